"""Data-quality checks: each returns its violations, and no rows means it passes.

Generic checks (:func:`check_not_null` ... :func:`check_between`) work on any
table.  :func:`run_checks` evaluates a whole list of declared checks at once
and fuses them: every row-level rule of a table (not null, pattern, range,
accepted values) is counted in a single aggregate over that table, all
uniqueness checks of a table share one shuffle, and only the relationship
checks need a join each.  Only the one-row-per-check report reaches the
driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmfunnel.functions import sql_text as _sql
from crmfunnel.functions.parsing import is_blank, parse_date, parse_timestamp
from crmfunnel.schemas import (
    CALL_STATUSES,
    CONTRACT_STATUSES,
    DIGITS_PATTERN,
    EMAIL_PATTERN,
    PHONE_PATTERN,
    PREMIUM_PATTERN,
    RECORD_ID,
)

# ---------------------------------------------------------------- generic checks


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (the empty string passes)."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value held by several rows, with ``n_records``."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, field: str, where: Column | None = None
) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``field``, after an optional filter."""
    rows = child.filter(F.col(column).isNotNull())
    if where is not None:
        rows = rows.filter(where)
    keys = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    return rows.join(keys, rows[column] == keys["_parent_key"], "left_anti")


def check_accepted_values(df: DataFrame, column: str, values: tuple[str, ...] | list[str]) -> DataFrame:
    """One row per non-NULL value outside ``values``, with ``n_records``."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose non-NULL ``column`` does not match ``pattern`` (use ``^...\\z`` for whole text)."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).rlike(pattern))


def check_between(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Rows whose non-NULL ``column`` lies outside the inclusive range [low, high]."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).between(low, high))


# ---------------------------------------------------------------- declared check suites


@dataclass(frozen=True)
class Check:
    """One declared check.  ``kind`` is not_null, unique, relationship, accepted_values, regex or range."""

    layer: str
    table: str
    column: str
    kind: str
    severity: str = "error"
    values: tuple = ()
    parent: str = ""
    parent_field: str = ""
    skip_blank: bool = False
    low: float | None = None
    high: float | None = None


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def _table_checks(layer: str, severity: str, staged: bool) -> list[Check]:
    """The column checks declared on the four CRM tables of one layer."""
    reps_id = "commercial_id" if staged else "id"

    def rel(table: str, column: str, parent: str, field: str, skip: bool = False) -> Check:
        return Check(layer, table, column, "relationship", severity, parent=parent, parent_field=field, skip_blank=skip)

    def nn(table: str, column: str) -> Check:
        return Check(layer, table, column, "not_null", severity)

    def un(table: str, column: str) -> Check:
        return Check(layer, table, column, "unique", severity)

    checks = [
        nn("leads", "lead_id"),
        un("leads", "lead_id"),
        nn("leads", "telephone"),
        un("leads", "telephone"),
        Check(layer, "leads", "telephone", "regex", severity, values=(PHONE_PATTERN,)),
        nn("leads", "email"),
        un("leads", "email"),
        Check(layer, "leads", "email", "regex", severity, values=(EMAIL_PATTERN,)),
        nn("leads", "date_creation"),
        rel("leads", "commercial_assigne_id", "commerciaux", reps_id, skip=not staged),
        nn("appels", "appel_id"),
        un("appels", "appel_id"),
        nn("appels", "lead_id"),
        rel("appels", "lead_id", "leads", "lead_id"),
        nn("appels", "commercial_id"),
        rel("appels", "commercial_id", "commerciaux", reps_id),
        nn("appels", "date_appel"),
        nn("appels", "duree_secondes"),
        nn("appels", "statut"),
        Check(layer, "appels", "statut", "accepted_values", severity, values=CALL_STATUSES),
        nn("contrats", "contrat_id"),
        un("contrats", "contrat_id"),
        nn("contrats", "lead_id"),
        rel("contrats", "lead_id", "leads", "lead_id"),
        nn("contrats", "commercial_id"),
        rel("contrats", "commercial_id", "commerciaux", reps_id),
        nn("contrats", "date_signature"),
        nn("contrats", "prime_annuelle"),
        nn("contrats", "statut"),
        Check(layer, "contrats", "statut", "accepted_values", severity, values=CONTRACT_STATUSES),
        nn("commerciaux", reps_id),
        un("commerciaux", reps_id),
        nn("commerciaux", "email"),
        un("commerciaux", "email"),
        nn("commerciaux", "nom"),
    ]
    if staged:
        checks.insert(20, Check(layer, "appels", "duree_secondes", "range", severity, low=0, high=7200))
        checks.append(Check(layer, "contrats", "prime_annuelle", "range", severity, low=0, high=5000))
    return checks


RAW_CHECKS: list[Check] = _table_checks("raw", "warn", staged=False)
STAGING_CHECKS: list[Check] = _table_checks("staging", "error", staged=True)
MART_CHECKS: list[Check] = [
    Check("marts", "commercial_performance", "commercial_id", "not_null"),
    Check("marts", "commercial_performance", "commercial_id", "unique"),
    Check("marts", "commercial_performance", "taux_joignabilite_pct", "range", low=0, high=100),
    Check("marts", "commercial_performance", "taux_conversion_pct", "range", low=0, high=100),
    Check("marts", "contrats_stat", "contrat_id", "not_null"),
    Check("marts", "contrats_stat", "contrat_id", "unique"),
    Check("marts", "contrats_stat", "lead_id", "not_null"),
    Check("marts", "contrats_stat", "lead_id", "relationship", parent="leads", parent_field="lead_id"),
    Check("marts", "contrats_stat", "delai_premier_appel_signature", "not_null"),
    Check("marts", "contrats_stat", "delai_premier_appel_signature", "range", "warn", low=0, high=365),
    Check("marts", "contrats_stat", "nombre_appels_avant_signature", "not_null"),
    Check("marts", "contrats_stat", "nombre_appels_avant_signature", "range", "warn", low=0, high=100),
]


def _row_failure(check: Check) -> Column:
    """True on a row that fails a row-level check."""
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "regex":
        return c.isNotNull() & ~c.rlike(check.values[0])
    if check.kind == "range":
        return c.isNotNull() & ~c.between(check.low, check.high)
    raise ValueError(check.kind)


def _tagged(df: DataFrame, entries: list[tuple[int, Column, Column]]) -> DataFrame:
    """One (check_id, value) row per entry whose condition holds, from one pass over ``df``."""
    return df.select(
        F.inline(
            F.array_compact(
                F.array(
                    *[
                        F.when(cond, F.struct(F.lit(i).alias("check_id"), value.cast("string").alias("value")))
                        for i, cond, value in entries
                    ]
                )
            )
        )
    )


def _union(parts: list[DataFrame]) -> DataFrame | None:
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out


def run_checks(tables: dict[str, DataFrame], checks: list[Check], parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Evaluate ``checks`` and return one row per check in :data:`REPORT_SCHEMA`.

    ``tables`` maps table names to the frames checked; ``parents`` maps the
    parent tables of relationship checks (defaults to ``tables``).  A
    uniqueness check fails once per repeated value and an accepted-values
    check once per distinct value outside its list; the others fail once per
    row.

    However many checks there are, the work is three pipelines, each reading
    every table once: failing cells of row rules are tagged with their check
    and counted together; the values of uniqueness and accepted-value checks
    are grouped together by (check, value); and all references are matched
    in one anti join on (check, key), with child keys pre-aggregated so a
    hot key travels as one row with its count.
    """
    parents = parents or tables
    spark = next(iter(tables.values())).sparkSession
    by_table: dict[str, list[tuple[int, Check]]] = {}
    for i, check in enumerate(checks):
        by_table.setdefault(check.table, []).append((i, check))

    failing, valued, children = [], [], []
    for table, items in by_table.items():
        df = tables[table]
        rows = [(i, _row_failure(c), F.lit(None)) for i, c in items if c.kind in ("not_null", "regex", "range")]
        values = [
            (i, F.col(c.column).isNotNull(), F.col(c.column)) for i, c in items if c.kind == "unique"
        ] + [
            (i, F.col(c.column).isNotNull() & ~F.col(c.column).isin(*c.values), F.col(c.column))
            for i, c in items
            if c.kind == "accepted_values"
        ]
        refs = []
        for i, c in items:
            if c.kind == "relationship":
                cond = F.col(c.column).isNotNull()
                if c.skip_blank:
                    cond = cond & ~is_blank(c.column)
                refs.append((i, cond, F.col(c.column)))
        if rows:
            failing.append(_tagged(df, rows).select("check_id"))
        if values:
            valued.append(_tagged(df, values))
        if refs:
            children.append(_tagged(df, refs))

    results = []
    if failing:
        results.append(_union(failing).groupBy("check_id").agg(F.count(F.lit(1)).alias("failures")))
    if valued:
        counts = _union(valued).groupBy("check_id", "value").agg(F.count(F.lit(1)).alias("n"))
        kinds = spark.createDataFrame(
            [(i, c.kind) for i, c in enumerate(checks) if c.kind in ("unique", "accepted_values")],
            "check_id int, kind string",
        )
        flagged = counts.join(F.broadcast(kinds), "check_id").filter(
            (F.col("kind") == "accepted_values") | (F.col("n") > 1)
        )
        results.append(flagged.groupBy("check_id").agg(F.count(F.lit(1)).alias("failures")))
    if children:
        child_keys = _union(children).groupBy("check_id", "value").agg(F.count(F.lit(1)).alias("n"))
        parent_keys = _union(
            [
                parents[c.parent]
                .select(F.lit(i).alias("check_id"), F.col(c.parent_field).cast("string").alias("value"))
                .filter(F.col("value").isNotNull())
                for i, c in enumerate(checks)
                if c.kind == "relationship"
            ]
        ).distinct()
        orphans = child_keys.join(parent_keys, ["check_id", "value"], "left_anti")
        results.append(orphans.groupBy("check_id").agg(F.sum("n").alias("failures")))

    meta = spark.createDataFrame(
        [(i, c.layer, c.table, c.column, _check_name(c), c.severity) for i, c in enumerate(checks)],
        "check_id int, layer string, table_name string, column_name string, check_name string, severity string",
    )
    report = meta
    if results:
        report = meta.join(_union(results), "check_id", "left")
    else:
        report = meta.withColumn("failures", F.lit(0))
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    status = (
        F.when(failures == 0, F.lit("pass")).when(F.col("severity") == "warn", F.lit("warn")).otherwise(F.lit("fail"))
    )
    return report.select(
        "layer", "table_name", "column_name", "check_name", "severity", failures.alias("failures"), status.alias("status")
    )


def _check_name(c: Check) -> str:
    """The check's kind: not_null, unique, relationship, accepted_values, regex or range.

    Each column carries at most one check of a kind, so (table, column,
    check name) identifies a check.
    """
    return c.kind


# ---------------------------------------------------------------- raw-table checks


def _numeric_violation(c: str, pattern: str = DIGITS_PATTERN) -> Column:
    return ~is_blank(c) & ~F.col(c).rlike(pattern)


NUMERIC_COLUMNS: dict[str, tuple[str, ...]] = {
    "leads": ("lead_id", "commercial_assigne_id"),
    "appels": ("appel_id", "lead_id", "commercial_id", "duree_secondes", "campagne_id"),
    "contrats": ("contrat_id", "lead_id", "commercial_id", "prime_annuelle"),
    "commerciaux": ("id",),
}
DATE_COLUMNS: dict[str, tuple[str, str]] = {
    "leads": ("date_creation", "timestamp"),
    "appels": ("date_appel", "timestamp"),
    "contrats": ("date_signature", "date"),
}


def _issues(df: DataFrame, table: str, issues: list[Column]) -> DataFrame:
    """One row per non-NULL issue, tagged with the table and the row's own id text."""
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(RECORD_ID[table]).alias("record_id"),
        F.explode(F.array_compact(F.array(*issues))).alias("issue"),
    )


def numeric_format_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-blank raw cell that should be a number but is not.

    Ids and durations must be digits only, the premium an optionally
    negative decimal with a point.  White space, signs, commas and a final
    line break all violate, so a negative duration is reported.  One scan
    per table.  Out: ``table_name, record_id, issue`` ('<column> not numeric').
    """
    out = None
    for table, columns in NUMERIC_COLUMNS.items():
        issues = [
            F.when(
                _numeric_violation(c, PREMIUM_PATTERN if c == "prime_annuelle" else DIGITS_PATTERN),
                F.lit(f"{c} not numeric"),
            )
            for c in columns
        ]
        part = _issues(tables[table], table, issues)
        out = part if out is None else out.unionByName(part)
    return out


def date_format_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-blank raw date or time cell that, trimmed, is not a real value of its form.

    ``date_creation`` and ``date_appel`` must read ``yyyy-MM-dd HH:mm:ss``,
    ``date_signature`` ``yyyy-MM-dd``.  Out: ``table_name, record_id, issue``
    ('<column> invalid format').
    """
    out = None
    for table, (c, kind) in DATE_COLUMNS.items():
        parsed = parse_timestamp(c) if kind == "timestamp" else parse_date(c)
        issue = F.when(~is_blank(c) & parsed.isNull(), F.lit(f"{c} invalid format"))
        part = _issues(tables[table], table, [issue])
        out = part if out is None else out.unionByName(part)
    return out


RAW_NOT_NULL: tuple[tuple[str, str], ...] = tuple(
    (c.table, c.column) for c in RAW_CHECKS if c.kind == "not_null"
)
RAW_UNIQUE: tuple[tuple[str, str], ...] = tuple((c.table, c.column) for c in RAW_CHECKS if c.kind == "unique")


def raw_not_null_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL cells per raw column declared not null, one aggregate per table.

    Out: ``table_name, column_name, failures, status`` ('pass' or 'warn').
    """
    out = None
    for table in dict.fromkeys(t for t, _ in RAW_NOT_NULL):
        cols = [c for t, c in RAW_NOT_NULL if t == table]
        agg = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        part = agg.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("failures")
                        )
                        for c in cols
                    ]
                )
            )
        )
        out = part if out is None else out.unionByName(part)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("warn")))


def raw_unique_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Values repeated in raw columns declared unique (exact text; '' is a value).

    Out: ``table_name, column_name, value, n_records``.  One shuffle per table.
    """
    out = None
    for table in dict.fromkeys(t for t, _ in RAW_UNIQUE):
        cols = [c for t, c in RAW_UNIQUE if t == table]
        pairs = tables[table].select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]))
        ).filter(F.col("value").isNotNull())
        part = (
            pairs.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1)
            .select(F.lit(table).alias("table_name"), "column_name", "value", "n_records")
        )
        out = part if out is None else out.unionByName(part)
    return out


RAW_REFERENCES: tuple[tuple[str, str, str, str, bool], ...] = tuple(
    (c.table, c.column, c.parent, c.parent_field, c.skip_blank) for c in RAW_CHECKS if c.kind == "relationship"
)


def raw_relationship_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw child rows whose non-NULL reference matches no parent value as exact text.

    The assigned rep of a lead is only checked when it is not ''.  Out:
    ``table_name, column_name, record_id, value``.
    """
    out = None
    for table, column, parent, field, skip in RAW_REFERENCES:
        where = ~is_blank(column) if skip else None
        orphans = check_relationship(tables[table], column, tables[parent], field, where)
        part = orphans.select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(RECORD_ID[table]).alias("record_id"),
            F.col(column).alias("value"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def accepted_value_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Call and contract statuses outside their accepted lists, with row counts; NULL passes."""
    calls = check_accepted_values(tables["appels"], "statut", CALL_STATUSES).select(
        F.lit("appels").alias("table_name"), F.lit("statut").alias("column_name"), "value", "n_records"
    )
    contracts = check_accepted_values(tables["contrats"], "statut", CONTRACT_STATUSES).select(
        F.lit("contrats").alias("table_name"), F.lit("statut").alias("column_name"), "value", "n_records"
    )
    return calls.unionByName(contracts)


def contact_format_checks(raw_leads: DataFrame) -> DataFrame:
    """Raw leads whose phone (11 digits) or email does not have the required form.

    Case-sensitive, ASCII only, whole text; NULL passes and '' fails.  One
    scan.  Out: ``lead_id, column_name, value``.
    """

    def bad(c: str, pattern: str) -> Column:
        return F.when(
            F.col(c).isNotNull() & ~F.col(c).rlike(pattern),
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")),
        )

    return raw_leads.select(
        "lead_id",
        F.inline(F.array_compact(F.array(bad("telephone", PHONE_PATTERN), bad("email", EMAIL_PATTERN)))),
    )


# ---------------------------------------------------------------- staged and mart checks


def staged_range_checks(calls: DataFrame, contracts: DataFrame) -> DataFrame:
    """Staged calls lasting over 7,200 s and contracts with a premium outside 0 to 5,000.

    Out: ``table_name, record_id, column_name, value`` (decimal(20,2)).
    """
    long_calls = check_between(calls, "duree_secondes", 0, 7200).select(
        F.lit("appels").alias("table_name"),
        F.col("appel_id").alias("record_id"),
        F.lit("duree_secondes").alias("column_name"),
        F.col("duree_secondes").cast("decimal(20,2)").alias("value"),
    )
    premiums = check_between(contracts, "prime_annuelle", 0, 5000).select(
        F.lit("contrats").alias("table_name"),
        F.col("contrat_id").alias("record_id"),
        F.lit("prime_annuelle").alias("column_name"),
        F.col("prime_annuelle").cast("decimal(20,2)").alias("value"),
    )
    return long_calls.unionByName(premiums)


def mart_quality_checks(rep_scorecard: DataFrame, cycle: DataFrame, staged_leads: DataFrame) -> DataFrame:
    """The twelve declared checks on the rep scorecard and the sales-cycle mart.

    Out: ``model, column_name, check_name, severity, failures, status``.
    """
    report = run_checks(
        {"commercial_performance": rep_scorecard, "contrats_stat": cycle},
        MART_CHECKS,
        parents={"leads": staged_leads},
    )
    return report.select(
        F.col("table_name").alias("model"), "column_name", "check_name", "severity", "failures", "status"
    )


def staging_quality_checks(staged: dict[str, DataFrame]) -> DataFrame:
    """The 37 declared checks on the four staged tables, one report row each."""
    return run_checks(staged, STAGING_CHECKS)


def quality_report(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    staged: dict[str, DataFrame],
    rep_scorecard: DataFrame,
    cycle: DataFrame,
    temporal: DataFrame,
) -> DataFrame:
    """All 86 declared checks: 35 on raw columns (warn), 37 on staging, 12 on marts, and the
    two table-wide tests (raw number/date formats, contracts signed before the first call).

    Out: ``layer, table_name, column_name, check_name, severity, failures, status``.
    """
    raw_report = run_checks(raw, RAW_CHECKS)
    staging_report = run_checks(staged, STAGING_CHECKS)
    mart_report = run_checks(
        {"commercial_performance": rep_scorecard, "contrats_stat": cycle}, MART_CHECKS, parents={"leads": staged["leads"]}
    )
    formats = numeric_format_violations(raw).unionByName(date_format_violations(raw))
    table_tests = formats.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("raw").alias("layer"),
        F.lit("*").alias("table_name"),
        F.lit("*").alias("column_name"),
        F.lit("data_type_validation").alias("check_name"),
        F.lit("error").alias("severity"),
        "failures",
    ).unionByName(
        temporal.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit("raw").alias("layer"),
            F.lit("contrats").alias("table_name"),
            F.lit("date_signature").alias("column_name"),
            F.lit("temporal_inconsistencies").alias("check_name"),
            F.lit("error").alias("severity"),
            "failures",
        )
    )
    table_tests = table_tests.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )
    return raw_report.unionByName(staging_report).unionByName(mart_report).unionByName(table_tests)


# Reference SQL (DuckDB, over the raw tables) restating what each check returns.
def _numeric_sql(table: str, column: str, record: str) -> str:
    pattern = "-?[0-9]+([.][0-9]+)?" if column == "prime_annuelle" else "[0-9]+"
    return (
        f"SELECT '{table}' AS table_name, {record} AS record_id, '{column} not numeric' AS issue FROM {table} "
        f"WHERE {column} IS NOT NULL AND {column} <> '' AND NOT regexp_full_match({column}, '{pattern}')"
    )


NUMERIC_FORMAT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _numeric_sql(t, c, RECORD_ID[t]) for t, cols in NUMERIC_COLUMNS.items() for c in cols
)

DATE_FORMAT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {RECORD_ID[t]} AS record_id, '{c} invalid format' AS issue FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} <> '' AND {(_sql.ts(c) if kind == 'timestamp' else _sql.date_(c))} IS NULL"
    for t, (c, kind) in DATE_COLUMNS.items()
)

RAW_NOT_NULL_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER ({c} IS NULL) AS failures, "
    f"CASE WHEN count(*) FILTER ({c} IS NULL) = 0 THEN 'pass' ELSE 'warn' END AS status FROM {t}"
    for t, c in RAW_NOT_NULL
)

RAW_UNIQUE_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS n_records FROM {t} "
    f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in RAW_UNIQUE
)

RAW_RELATIONSHIP_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, x.{RECORD_ID[t]} AS record_id, x.{c} AS value "
    f"FROM {t} x WHERE x.{c} IS NOT NULL {'AND x.' + c + " <> ''" if skip else ''} "
    f"AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{f} = x.{c})"
    for t, c, p, f, skip in RAW_REFERENCES
)

ACCEPTED_VALUE_CHECKS_SQL = f"""
SELECT 'appels' AS table_name, 'statut' AS column_name, statut AS value, count(*) AS n_records FROM appels
WHERE statut IS NOT NULL AND statut NOT IN ({", ".join(f"'{s}'" for s in CALL_STATUSES)}) GROUP BY statut
UNION ALL
SELECT 'contrats', 'statut', statut, count(*) FROM contrats
WHERE statut IS NOT NULL AND statut NOT IN ({", ".join(f"'{s}'" for s in CONTRACT_STATUSES)}) GROUP BY statut"""

CONTACT_FORMAT_CHECKS_SQL = """
SELECT lead_id, 'telephone' AS column_name, telephone AS value FROM leads
WHERE telephone IS NOT NULL AND NOT regexp_full_match(telephone, '[0-9]{11}')
UNION ALL
SELECT lead_id, 'email', email FROM leads
WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+[.][a-zA-Z]{2,}')"""

STAGED_RANGE_CHECKS_SQL = f"""WITH {_sql.staged_ctes()}
SELECT 'appels' AS table_name, appel_id AS record_id, 'duree_secondes' AS column_name,
       CAST(duree_secondes AS DECIMAL(20,2)) AS value
FROM stg_calls WHERE duree_secondes IS NOT NULL AND NOT (duree_secondes BETWEEN 0 AND 7200)
UNION ALL
SELECT 'contrats', contrat_id, 'prime_annuelle', CAST(prime_annuelle AS DECIMAL(20,2))
FROM stg_contracts WHERE prime_annuelle IS NOT NULL AND NOT (prime_annuelle BETWEEN 0 AND 5000)"""
