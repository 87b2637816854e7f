"""How properties are shown: rate colour bands, class labels, amounts as text,
map marker styles and parcel links.  All are built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Map colour scale: (inclusive upper bound of the effective rate, colour).
RATE_BANDS: list[tuple[float, str]] = [
    (0.0, "#000000"),
    (0.003, "#137900"),
    (0.007, "#449500"),
    (0.010, "#83B000"),
    (0.015, "#CAC600"),
    (0.025, "#E3A100"),
    (0.035, "#E86610"),
    (0.045, "#ED3020"),
    (1.0, "#F12F4D"),
]

# Colours of the class comparison: below the class median, and at or above it.
LOWER_COLOR, HIGHER_COLOR = "#137900", "#F12F4D"

# Tax class labels shown in the property report.
CLASS_DESCRIPTIONS: dict[int, str] = {
    1: "Residential with up to three units",
    2: "Residential with four or more units",
    3: "Utilities",
    4: "Commercial or industrial",
}

# Marker radius by map zoom: (largest zoom, radius); above the last, 15.
ZOOM_RADII: list[tuple[float, float]] = [
    (15.5, 0.5), (16.0, 1.0), (17.0, 1.5), (18.0, 3.0), (18.5, 5.0), (19.0, 10.0),
]
MAX_RADIUS = 15.0
# Touch screens get bigger markers above this zoom.
TOUCH_ZOOM, TOUCH_EXTRA = 17.0, 2.0
FILL_OPACITY, SELECTED_FILL_OPACITY = 0.3, 0.8
STROKE_WEIGHT, STROKE_OPACITY = 2, 1.0


def rate_band_index(rate: Column) -> Column:
    """Position 1-9 of the first band whose bound is at least the rate; 1 (the
    black band) for NULL, NaN and rates above the last bound."""
    out = F.when(rate.isNull() | F.isnan(rate) | (rate > F.lit(RATE_BANDS[-1][0])), F.lit(1))
    for i, (bound, _) in enumerate(RATE_BANDS, start=1):
        out = out.when(rate <= F.lit(bound), F.lit(i))
    return out.otherwise(F.lit(1)).cast("int")


def rate_band_color(band_index: Column) -> Column:
    """Colour of a band position."""
    colors = F.array(*[F.lit(c) for _, c in RATE_BANDS])
    return F.element_at(colors, band_index)


def class_description(tax_class: Column) -> Column:
    """Label of a tax class; NULL for other or NULL classes."""
    labels = F.create_map(*[x for k, v in CLASS_DESCRIPTIONS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(labels, tax_class.cast("int"))


def dollars_text(amount: Column) -> Column:
    """Whole dollars, rounded half away from zero, with thousands separators
    and the minus sign before ``$``: ``-$1,235``.  NULL stays NULL."""
    whole = F.round(amount.cast(T.DecimalType(38, 2)), 0)
    sign = F.when(whole < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(
        amount.isNotNull(), F.concat(sign, F.lit("$"), F.format_number(F.abs(whole), 0))
    )


def percent_text(rate: Column) -> Column:
    """Rate x 100 rounded half away from zero to 2 places, trailing zeros and
    a bare point dropped, then ``%``: 0.015 -> ``1.5%``.  NULL or NaN gives
    ``0.0%``.  Decimal arithmetic avoids binary rounding at exact halves."""
    scaled = F.round(rate.cast(T.DecimalType(38, 10)) * F.lit(100), 2).cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(scaled, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(rate.isNull() | F.isnan(rate), F.lit("0.0%")).otherwise(
        F.concat(trimmed, F.lit("%"))
    )


def marker_radius(zoom: float, touch: bool) -> float:
    """Marker radius for a zoom level and device (a parameter, not a column)."""
    radius = next((r for z, r in ZOOM_RADII if zoom <= z), MAX_RADIUS)
    if touch and zoom > TOUCH_ZOOM:
        radius += TOUCH_EXTRA
    return radius


def marker_radius_col(zoom: Column, touch: Column) -> Column:
    """Marker radius per row, for per-request zoom and device."""
    out = None
    for z, r in ZOOM_RADII:
        out = F.when(zoom <= F.lit(z), F.lit(r)) if out is None else out.when(zoom <= F.lit(z), F.lit(r))
    base = out.otherwise(F.lit(MAX_RADIUS))
    extra = F.when(F.coalesce(touch, F.lit(False)) & (zoom > F.lit(TOUCH_ZOOM)), F.lit(TOUCH_EXTRA))
    return base + F.coalesce(extra, F.lit(0.0))


def bbl_parts(bbl: Column) -> tuple[Column, Column, Column]:
    """Borough (1), block (5) and lot (4) characters of a BBL text."""
    return F.substring(bbl, 1, 1), F.substring(bbl, 2, 5), F.substring(bbl, 7, 4)
