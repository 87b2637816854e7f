"""Every query with a SQL statement of the same result, compared on the
small scale tables and on the odd-rows tables (nulls, repeats, repeated keys).
"""

from __future__ import annotations

import pytest

from parceltax.plans import (
    comparisons, corrections, estimate, history, inequality, locations, quality, ranking, refresh, release, report, search, spatial, summaries, tiles,
    transition, trends,
)
from parceltax.streaming import requests, visits
from tests.compare import assert_same, duck

CASES = [
    ("estimated_tax_bills", estimate.bills, estimate.ESTIMATED_TAX_BILLS_SQL),
    ("tax_bill", estimate.tax_bill, estimate.TAX_BILL_SQL),
    ("effective_tax_rate", estimate.effective_tax_rate, estimate.EFFECTIVE_TAX_RATE_SQL),
    ("rate_scenario_bills", estimate.rate_scenario_bills, estimate.RATE_SCENARIO_BILLS_SQL),
    ("property_attributes", estimate.property_attributes, estimate.PROPERTY_ATTRIBUTES_SQL),
    ("mappable_properties", estimate.mappable_properties, estimate.MAPPABLE_PROPERTIES_SQL),
    ("condo_rollup", estimate.condo_rollup, estimate.CONDO_ROLLUP_SQL),
    ("representative_lot", estimate.representative_lot, estimate.REPRESENTATIVE_LOT_SQL),
    ("component_lots", estimate.component_lots, estimate.COMPONENT_LOTS_SQL),
    ("normalize_assessments", estimate.normalize_assessments, estimate.NORMALIZE_ASSESSMENTS_SQL),
    ("normalize_lots", estimate.normalize_lots, estimate.NORMALIZE_LOTS_SQL),
    ("condo_unit_flag", estimate.condo_unit_flag, estimate.CONDO_UNIT_FLAG_SQL),
    ("property_group_key", estimate.property_group_key, estimate.PROPERTY_GROUP_KEY_SQL),
    ("citywide_condo_number", estimate.citywide_condo_number, estimate.CITYWIDE_CONDO_NUMBER_SQL),
    ("abatement_period_filter", estimate.abatement_period_filter, estimate.ABATEMENT_PERIOD_FILTER_SQL),
    ("abatement_totals", estimate.abatement_totals, estimate.ABATEMENT_TOTALS_SQL),
    ("join_abatements", estimate.join_abatements, estimate.JOIN_ABATEMENTS_SQL),
    ("join_rates", estimate.join_rates, estimate.JOIN_RATES_SQL),
    ("join_lots", estimate.join_lots, estimate.JOIN_LOTS_SQL),
    ("class_rate_quantiles", ranking.class_rate_quantiles, ranking.CLASS_RATE_QUANTILES_SQL),
    ("district_rate_quantiles", ranking.district_rate_quantiles, ranking.DISTRICT_RATE_QUANTILES_SQL),
    ("rate_percentile", ranking.rate_percentile, ranking.RATE_PERCENTILE_SQL),
    ("rate_comparison", ranking.rate_comparison, ranking.RATE_COMPARISON_SQL),
    ("rate_bands", ranking.rate_bands, ranking.RATE_BANDS_SQL),
    ("rate_band_distribution", ranking.rate_band_distribution, ranking.RATE_BAND_DISTRIBUTION_SQL),
    ("top_rate_properties", ranking.top_rate_properties, ranking.TOP_RATE_PROPERTIES_SQL),
    ("value_decile_rates", ranking.value_decile_rates, ranking.VALUE_DECILE_RATES_SQL),
    ("exemption_share_by_class", trends.exemption_share_by_class, trends.EXEMPTION_SHARE_BY_CLASS_SQL),
    ("rate_change_between_snapshots", trends.rate_change_between_snapshots,
     trends.RATE_CHANGE_BETWEEN_SNAPSHOTS_SQL),
    ("district_burden_gap", trends.district_burden_gap, trends.DISTRICT_BURDEN_GAP_SQL),
    ("class_rate_history", trends.class_rate_history, trends.CLASS_RATE_HISTORY_SQL),
    ("condo_unit_rate_spread", trends.condo_unit_rate_spread, trends.CONDO_UNIT_RATE_SPREAD_SQL),
    ("parcel_links", report.parcel_links, report.PARCEL_LINKS_SQL),
    ("class_descriptions", report.class_descriptions, report.CLASS_DESCRIPTIONS_SQL),
    ("formatted_amounts", report.formatted_amounts, report.FORMATTED_AMOUNTS_SQL),
    ("bounds_filter", report.bounds_filter, report.BOUNDS_FILTER_SQL),
    ("map_layer", report.map_layer, report.MAP_LAYER_SQL),
    ("viewport_layer", report.viewport_layer, report.VIEWPORT_LAYER_SQL),
    ("property_lookup", report.property_lookup, report.PROPERTY_LOOKUP_SQL),
    ("district_tax_summary", summaries.district_tax_summary, summaries.DISTRICT_TAX_SUMMARY_SQL),
    ("council_tax_summary", summaries.council_tax_summary, summaries.COUNCIL_TAX_SUMMARY_SQL),
    ("community_tax_summary", summaries.community_tax_summary, summaries.COMMUNITY_TAX_SUMMARY_SQL),
    ("class_tax_summary", summaries.class_tax_summary, summaries.CLASS_TAX_SUMMARY_SQL),
    ("owner_portfolios", summaries.owner_portfolios, summaries.OWNER_PORTFOLIOS_SQL),
    ("owner_name_portfolios", summaries.owner_name_portfolios, summaries.OWNER_NAME_PORTFOLIOS_SQL),
    ("negative_bill_properties", summaries.negative_bill_properties, summaries.NEGATIVE_BILL_PROPERTIES_SQL),
    ("unrated_properties", summaries.unrated_properties, summaries.UNRATED_PROPERTIES_SQL),
    ("duplicate_abatement_rows", quality.duplicate_abatement_rows, quality.DUPLICATE_ABATEMENT_ROWS_SQL),
    ("duplicate_assessment_rows", quality.duplicate_assessment_rows, quality.DUPLICATE_ASSESSMENT_ROWS_SQL),
    ("duplicate_lot_bbls", quality.duplicate_lot_bbls, quality.DUPLICATE_LOT_BBLS_SQL),
    ("orphan_lots", quality.orphan_lots, quality.ORPHAN_LOTS_SQL),
    ("unmatched_parcels", quality.unmatched_parcels, quality.UNMATCHED_PARCELS_SQL),
    ("mixed_class_condos", quality.mixed_class_condos, quality.MIXED_CLASS_CONDOS_SQL),
    ("snapshot_value_changes", quality.snapshot_value_changes, quality.SNAPSHOT_VALUE_CHANGES_SQL),
    ("assessment_change_summary", quality.assessment_change_summary, quality.ASSESSMENT_CHANGE_SUMMARY_SQL),
    ("abatement_program_totals", quality.abatement_program_totals, quality.ABATEMENT_PROGRAM_TOTALS_SQL),
    ("load_boundaries", spatial.load_boundaries, spatial.LOAD_BOUNDARIES_SQL),
    ("spatial_join", spatial.spatial_join, spatial.SPATIAL_JOIN_SQL),
    ("district_coverage_gaps", spatial.district_coverage_gaps, spatial.DISTRICT_COVERAGE_GAPS_SQL),
    ("overlapping_district_hits", spatial.overlapping_district_hits, spatial.OVERLAPPING_DISTRICT_HITS_SQL),
    ("extract_lots", refresh.extract_lots, refresh.EXTRACT_LOTS_SQL),
    ("extract_abatements", refresh.extract_abatements, refresh.EXTRACT_ABATEMENTS_SQL),
    ("extract_assessments", refresh.extract_assessments, refresh.EXTRACT_ASSESSMENTS_SQL),
    ("snapshot_periods", refresh.snapshot_periods, refresh.SNAPSHOT_PERIODS_SQL),
    ("row_count_audit", refresh.row_count_audit, refresh.ROW_COUNT_AUDIT_SQL),
    ("address_search", search.address_search, search.ADDRESS_SEARCH_SQL),
    ("search_to_report", search.search_to_report, search.SEARCH_TO_REPORT_SQL),
    ("property_report", report.property_report, report.PROPERTY_REPORT_SQL),
    ("click_lookup_stream", requests.click_lookup_stream, report.CLICKED_BILLS_SQL),
    ("search_request_stream", requests.search_request_stream, search.SEARCH_REQUESTS_SQL),
    ("search_quality", search.search_quality, search.SEARCH_QUALITY_SQL),
    ("yearly_release", release.yearly_release, release.YEARLY_RELEASE_SQL),
    ("bill_corrections", corrections.bill_corrections, corrections.BILL_CORRECTIONS_SQL),
    ("rental_condo_gap", comparisons.rental_condo_gap, comparisons.RENTAL_CONDO_GAP_SQL),
    ("permit_adjusted_values", comparisons.permit_adjusted_values, comparisons.PERMIT_ADJUSTED_VALUES_SQL),
    ("comparable_property_rates", comparisons.comparable_property_rates, comparisons.COMPARABLE_PROPERTY_RATES_SQL),
    ("value_at_click", history.value_at_click, history.VALUE_AT_CLICK_SQL),
    ("map_sessions", visits.map_sessions, visits.MAP_SESSIONS_SQL),
    ("rate_inequality", inequality.rate_inequality, inequality.RATE_INEQUALITY_SQL),
    ("map_tiles", tiles.map_tiles, tiles.MAP_TILES_SQL),
    ("equal_rate_transition", transition.equal_rate_transition, transition.EQUAL_RATE_TRANSITION_SQL),
    ("property_locations", locations.property_locations, locations.PROPERTY_LOCATIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_small_scale(spark, sf_small, name, job, sql):
    assert_same(job(spark, sf_small), duck(sf_small), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
