"""Column expressions for parcel identifiers and classes.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Building class of a condominium's billing lot.
BILLING_LOT_CLASS = "R0"


def as_text(c: Column | str) -> Column:
    """An integer id as plain decimal text (no sign, point or exponent for
    the non-negative ids used here)."""
    return F.col(c).cast("string") if isinstance(c, str) else c.cast("string")


def tax_class(curtaxclass: Column | str = "curtaxclass") -> Column:
    """The tax class digit as a number: ``'2A'`` and ``'2a'`` give 2.

    Under ANSI mode a first character that is not a digit raises, as a plain
    cast would; a NULL class gives NULL.
    """
    c = F.col(curtaxclass) if isinstance(curtaxclass, str) else curtaxclass
    return F.substring(c, 1, 1).cast("bigint")


def condo_unit_flag(condo_number: Column | str = "condo_number",
                    bldg_class: Column | str = "bldg_class") -> Column:
    """Three-valued unit flag: a condo number and a building class other than
    the billing lot's.  No condo number gives false; a condo number with a NULL
    building class gives NULL (SQL AND semantics)."""
    condo = F.col(condo_number) if isinstance(condo_number, str) else condo_number
    bldg = F.col(bldg_class) if isinstance(bldg_class, str) else bldg_class
    return condo.isNotNull() & (bldg != F.lit(BILLING_LOT_CLASS))


def property_group_key(condo_number: Column | str = "condo_number",
                       parid: Column | str = "parid") -> Column:
    """The property a parcel belongs to: its condo number, else its own BBL.

    Condo numbers and BBLs share one text key space; they stay apart because
    condo numbers have fewer than ten digits.
    """
    return F.coalesce(as_text(condo_number), as_text(parid))


def citywide_condo_number(bbl_text: Column, condono: Column | str = "condono") -> Column:
    """Borough digit followed by the per-borough condo number, no padding;
    NULL when either part is NULL."""
    c = F.col(condono) if isinstance(condono, str) else condono
    return F.concat(F.substring(bbl_text, 1, 1), c.cast("string"))


def borough_digit(parid: Column | str = "parid") -> Column:
    """The borough digit of a 10-digit BBL as a number."""
    c = F.col(parid) if isinstance(parid, str) else parid
    return F.substring(c.cast("string"), 1, 1).cast("int")
