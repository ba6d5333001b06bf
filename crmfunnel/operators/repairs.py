"""Repair raw cells that staging rejects only because of another notation.

Exports from other tools write days first, decimals with a comma, seconds with
their unit or campaigns with a letter.  The value is not in doubt, so the cell
is rewritten in the usual notation.  A row is released only if that mends all
its rejected cells; anything else is for a person to decide.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmfunnel.functions import sql_text as _sql
from crmfunnel.functions.parsing import is_blank, stripped, unparseable
from crmfunnel.operators import staging as S
from crmfunnel.schemas import RAW_COLUMNS, RECORD_ID
from crmfunnel.sources.raw import RawTables

# The notations that are understood and the usual form of each, per column.
NOTATIONS: dict[str, tuple[str, str]] = {
    "date_signature": (r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1"),
    "date_creation": (r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z", "$3-$2-$1 $4:00"),
    "date_appel": (r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z", "$3-$2-$1 $4:00"),
    "prime_annuelle": (r"^([+-]?[0-9]+),([0-9]+)\z", "$1.$2"),
    "duree_secondes": (r"^([0-9]+)s\z", "$1"),
    "campagne_id": (r"^C([0-9]+)\z", "$1"),
}
# Text that stands for "none" in an optional column.
ABSENT = {"commercial_assigne_id": r"^[nN]/[aA]\z"}

_PARSERS = {"commerciaux": S.REP_PARSERS, "leads": S.LEAD_PARSERS, "appels": S.CALL_PARSERS, "contrats": S.CONTRACT_PARSERS}
# Staging drops rows of these tables that have no id, whatever else they hold.
_NEED_ID = ("commerciaux", "leads")


def _usual(column: str) -> Column:
    """The cell in the usual notation; NULL if it is in none that is understood, or means "none"."""
    if column not in NOTATIONS:
        return F.lit(None).cast("string")
    pattern, usual = NOTATIONS[column]
    text = stripped(column)
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, usual))


def _judged(rows: DataFrame, table: str) -> tuple[dict[str, Column], Column]:
    """Which cells staging rejects, by column, and whether the row is released."""
    parsers = dict(_PARSERS[table].values())
    rejected = {c: unparseable(c, parse(F.col(c))) for c, parse in parsers.items()}

    def mended(column: str) -> Column:
        if column in ABSENT:
            return stripped(column).rlike(ABSENT[column])
        return parsers[column](_usual(column)).isNotNull()

    released = reduce(or_, rejected.values()) & reduce(and_, [~bad | mended(c) for c, bad in rejected.items()])
    return rejected, released & ~is_blank(RECORD_ID[table]) if table in _NEED_ID else released


def repaired_table(rows: DataFrame, table: str) -> DataFrame:
    """The raw table with the rejected cells of released rows in the usual notation, all else unchanged."""
    rejected, released = _judged(rows, table)
    changed = {c: F.when(F.col("_released") & bad, _usual(c)).otherwise(F.col(c)) for c, bad in rejected.items()}
    return rows.withColumn("_released", released).withColumns(changed).select(*RAW_COLUMNS[table])


def repaired_tables(raw: RawTables) -> RawTables:
    """All four raw tables, repaired; repairing them again changes nothing."""
    return RawTables(**{table: repaired_table(rows, table) for table, rows in raw.as_dict().items()})


def repaired_cells(raw: RawTables) -> DataFrame:
    """One row per repaired cell: ``table_name, record_id, column_name, old_value, new_value``."""

    def cells(table: str, rows: DataFrame) -> DataFrame:
        rejected, released = _judged(rows, table)
        each = [
            F.when(bad, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), _usual(c).alias("new_value")))
            for c, bad in rejected.items()
        ]
        found = rows.filter(released).select(F.col(RECORD_ID[table]).alias("record_id"), F.array_compact(F.array(*each)).alias("cells"))
        return found.select(F.lit(table).alias("table_name"), "record_id", F.inline("cells"))

    return reduce(DataFrame.union, [cells(table, rows) for table, rows in raw.as_dict().items()])


def _cell(column: str, parse: Callable[[str], str], new: str = "NULL", right: str | None = None) -> str:
    right = right or f"{parse(f'({new})')} IS NOT NULL"
    return (
        f"{{'column_name': '{column}', 'old_value': {column}, 'new_value': CAST({new} AS VARCHAR), "
        f"'bad': {_sql.bad(column, parse(column))}, 'right': coalesce({right}, false)}}"
    )


def _day_first(column: str, given: str, usual: str) -> str:
    return f"strftime(try_strptime({_sql.clean(column)}, '{given}'), '{usual}')"


def _repairs_sql(table: str, record: str, *cells: str, kept: str = "true") -> str:
    return f"""SELECT '{table}' AS table_name, record_id, cell.column_name, cell.old_value, cell.new_value FROM (
  SELECT record_id, unnest(cells) AS cell FROM (SELECT {record} AS record_id, [{", ".join(cells)}] AS cells FROM {table} WHERE {kept})
  WHERE len([c FOR c IN cells IF c.bad AND NOT c.right]) = 0
) WHERE cell.bad"""


# Reference SQL (DuckDB, over the raw tables) restating the repaired cells.
REPAIR_QUARANTINED_ROWS_SQL = "\nUNION ALL\n".join(
    [
        _repairs_sql(
            "leads",
            "lead_id",
            _cell("lead_id", _sql.long),
            _cell("date_creation", _sql.ts, _day_first("date_creation", "%d/%m/%Y %H:%M", "%Y-%m-%d %H:%M:%S")),
            _cell("commercial_assigne_id", _sql.long, right=f"lower({_sql.clean('commercial_assigne_id')}) = 'n/a'"),
            kept="lead_id <> ''",
        ),
        _repairs_sql(
            "appels",
            "appel_id",
            *[_cell(c, _sql.long) for c in ("appel_id", "lead_id", "commercial_id")],
            _cell("date_appel", _sql.ts, _day_first("date_appel", "%d/%m/%Y %H:%M", "%Y-%m-%d %H:%M:%S")),
            _cell("duree_secondes", _sql.int_, f"regexp_extract({_sql.clean('duree_secondes')}, '^([0-9]+)s$', 1)"),
            _cell("campagne_id", _sql.int_, f"regexp_extract({_sql.clean('campagne_id')}, '^C([0-9]+)$', 1)"),
        ),
        _repairs_sql(
            "contrats",
            "contrat_id",
            *[_cell(c, _sql.long) for c in ("contrat_id", "lead_id", "commercial_id")],
            _cell("date_signature", _sql.date_, _day_first("date_signature", "%d/%m/%Y", "%Y-%m-%d")),
            _cell("prime_annuelle", _sql.premium, f"replace({_sql.clean('prime_annuelle')}, ',', '.')"),
        ),
    ]
)
