"""Reports and reconciliations over the posting layers and the raw exports.

Most reports are one aggregation over the annotated base layers: a base
posting carries the number of entity flags 0 and 1 and partner flags 0 and 1
matching it, so its contribution to a layer is its amount times a count and
no layer needs to be materialised to be totalled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consoflow.config import DEFAULT_CONFIG, ConsolidationConfig
from consoflow.functions import exact_total, offset_account
from consoflow.operators.layers import COPIES, LayerRow, elimination_rows, layer_rows
from consoflow.operators.lookups import bounded_broadcast
from consoflow.operators.rollforward import carry_forward_filter, opening_balances, union_layers
from consoflow.operators.scope import master_entities
from consoflow.plans.consolidation import Consolidation, ConsolidationInputs, base_layer
from consoflow.plans.flags import entity_codes, entity_master_header
from consoflow.schemas import EXPORT_COLUMNS, TOTAL_TYPE, missing_columns
from consoflow.sources.tables import new_run_dir, read_table

SOURCES = (("ledger_postings", "ledger"), ("journal_entries", "journal"))


def _consolidation(spark, tables_dir, config) -> Consolidation:
    return Consolidation.build(ConsolidationInputs.from_tables(spark, tables_dir), config)


def _weighted_total(weight) -> F.Column:
    """Exact sum of LC_Amount times a row multiplicity, nulls skipped, 0 when none."""
    return exact_total(F.col("LC_Amount") * weight)


def _unflagged(col_zero: str, col_one: str) -> F.Column:
    return (F.col(col_zero) == 0) & (F.col(col_one) == 0)


def unflagged_postings(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Base-layer ledger postings with no usable entity flag, per entity-month key."""
    cons = _consolidation(spark, tables_dir, config)
    return (
        cons.ledger.where(_unflagged("scope_out", "scope_in"))
        .groupBy("Period_Level")
        .agg(F.count(F.lit(1)).alias("rows"), exact_total().alias("total"))
    )


def scope_reconciliation(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per entity-month: base total against in-scope, reversed and unflagged totals."""
    cons = _consolidation(spark, tables_dir, config)
    unflagged = F.when(_unflagged("scope_out", "scope_in"), 1).otherwise(0)
    return cons.ledger.groupBy("Period_Level").agg(
        exact_total().alias("base_total"),
        _weighted_total(F.col("scope_in")).alias("kept_total"),
        _weighted_total(-F.col("scope_out")).alias("reversed_total"),
        _weighted_total(unflagged).alias("unflagged_total"),
    )


def elimination_net_check(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows, net and gross of both elimination layers per layer, entity-month and partner-month.

    The layers are aggregated in their weighted form (each leg once with its
    number of copies), so a key repeated in the flag sheets multiplies the
    counts and totals, not the rows that are generated and shuffled.
    """
    cons = _consolidation(spark, tables_dir, config)
    legs = cons.ledger_elimination(weighted=True).unionByName(cons.journal_elimination(weighted=True))
    return legs.groupBy("D_AU", "Period_Level", "Period_Partner").agg(
        F.sum(COPIES).cast("bigint").alias("rows"),
        _weighted_total(F.col(COPIES)).alias("net"),
        exact_total(F.abs("LC_Amount") * F.col(COPIES)).alias("gross"),
    )


def carry_forward_reconciliation(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per audit layer: carry-forward base rows and total against the opening balances."""
    cons = _consolidation(spark, tables_dir, config)
    base = cons.weighted_carry_forward_base()
    opening = cons.opening_balances()
    b = base.groupBy("D_AU").agg(
        F.sum(COPIES).cast("bigint").alias("base_rows"), _weighted_total(F.col(COPIES)).alias("base_total")
    )
    o = opening.groupBy("D_AU").agg(F.count(F.lit(1)).alias("opening_rows"), exact_total().alias("opening_total"))
    joined = b.join(o, b["D_AU"].eqNullSafe(o["D_AU"]), "left")
    return joined.select(
        b["D_AU"],
        "base_rows",
        "base_total",
        F.coalesce("opening_rows", F.lit(0).cast("bigint")).alias("opening_rows"),
        F.coalesce("opening_total", F.lit(0).cast(TOTAL_TYPE)).alias("opening_total"),
    )


def journal_double_treatment(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Journal postings both reversed as out of scope and eliminated as intercompany."""
    cons = _consolidation(spark, tables_dir, config)
    both = cons.journal.where((F.col("scope_out") > 0) & (F.col("eliminate") > 0))
    return both.groupBy("Period_Level", "Period_Partner").agg(
        F.count(F.lit(1)).alias("rows"), exact_total().alias("total")
    )


def partner_elimination_summary(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Matches and eliminated amounts per elimination layer and partner-month."""
    cons = _consolidation(spark, tables_dir, config)
    codes = config.layers
    ledger = cons.ledger.select(
        F.lit(codes.ledger_elimination).alias("D_AU"), "Period_Partner", "LC_Amount",
        (F.col("scope_in") * F.col("eliminate")).alias("matches"),
    )
    journal = cons.journal.select(
        F.lit(codes.journal_elimination).alias("D_AU"), "Period_Partner", "LC_Amount",
        F.col("eliminate").alias("matches"),
    )
    rows = ledger.unionByName(journal).where(F.col("matches") > 0)
    return rows.groupBy("D_AU", "Period_Partner").agg(
        F.sum("matches").cast("bigint").alias("postings"), _weighted_total(F.col("matches")).alias("eliminated")
    )


def elimination_by_account_pair(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eliminated amounts per layer, month, entity, partner and account pair.

    An eliminated posting moves its amount off its own account onto an
    offset account (one without a flow, another with one). Summing per
    (account, offset account) pair shows which intercompany balances each
    entity eliminates against each partner, and on which accounts, so a
    balance that does not match its counterpart can be traced to accounts.
    ``eliminated`` is the total of the eliminated postings: the negated leg
    books minus that amount on ``AccountCode`` and the offset leg books it
    on ``offset_account``. The annotated bases are grouped once, with
    partial aggregation before the shuffle.
    """
    cons = _consolidation(spark, tables_dir, config)
    codes = config.layers
    offset = offset_account("FlowAccount", config.offset_account_no_flow, config.offset_account_with_flow)

    def legs(df: DataFrame, layer: str, matches: Column) -> DataFrame:
        return df.select(
            F.lit(layer).alias("D_AU"), "dataPeriod", "LevelName", "Partner", "AccountCode",
            offset.alias("offset_account"), "LC_Amount", matches.alias("matches"),
        )

    ledger = legs(cons.ledger, codes.ledger_elimination, F.col("scope_in") * F.col("eliminate"))
    journal = legs(cons.journal, codes.journal_elimination, F.col("eliminate"))
    rows = ledger.unionByName(journal).where(F.col("matches") > 0)
    return rows.groupBy("D_AU", "dataPeriod", "LevelName", "Partner", "AccountCode", "offset_account").agg(
        F.sum("matches").cast("bigint").alias("postings"), _weighted_total(F.col("matches")).alias("eliminated")
    )


def journal_unscoped_carried(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Journal postings carried forward although no usable entity flag matches them."""
    cons = _consolidation(spark, tables_dir, config)
    rows = carry_forward_filter(cons.journal, config).where(_unflagged("scope_out", "scope_in"))
    return rows.groupBy("Period_Level").agg(F.count(F.lit(1)).alias("rows"), exact_total().alias("total"))


def input_schema_check(spark, tables_dir, required=EXPORT_COLUMNS) -> DataFrame:
    """One row per export input and required column it lacks (exact names)."""
    rows = []
    for table, _ in SOURCES:
        df = read_table(spark, tables_dir, table)
        rows += [(table, c) for c in missing_columns(df, required)]
    schema = T.StructType([T.StructField("input", T.StringType()), T.StructField("missing_column", T.StringType())])
    return spark.createDataFrame(rows, schema)


def consolidated_totals(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG, cons: Consolidation | None = None):
    """Consolidated trial balance: the five consolidated layers per month, entity, account and partner."""
    cons = cons or _consolidation(spark, tables_dir, config)
    rows = cons.consolidated_rows(weighted=True)
    return rows.groupBy("dataPeriod", "LevelName", "AccountCode", "Partner").agg(
        F.sum(COPIES).cast("bigint").alias("rows"), _weighted_total(F.col(COPIES)).alias("total")
    )


def consolidated_entity_totals(cons: Consolidation) -> DataFrame:
    """Consolidated total per month and entity, summed straight from the layers' rows."""
    return cons.consolidated_rows(weighted=True).groupBy("dataPeriod", "LevelName").agg(_weighted_total(F.col(COPIES)).alias("total"))


def dropped_rows_audit(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows and amounts removed by the cutoff and by the entity exclusion."""
    parts = []
    for table, _ in SOURCES:
        df = read_table(spark, tables_dir, table)
        reason = F.when(F.col("dataPeriod") < F.lit(config.cutoff), F.lit("before cutoff")).when(
            F.col("LevelName").isin(list(config.excluded_entities)), F.lit("excluded entity")
        )
        parts.append(df.select(F.lit(table).alias("input"), reason.alias("reason"), "Amount"))
    rows = union_layers(*parts).where(F.col("reason").isNotNull())
    return rows.groupBy("input", "reason").agg(F.count(F.lit(1)).alias("rows"), exact_total("Amount").alias("total"))


def _all_postings(spark, tables_dir, columns) -> DataFrame:
    parts = [
        read_table(spark, tables_dir, table).select(F.lit(source).alias("source"), *columns)
        for table, source in SOURCES
    ]
    return union_layers(*parts)


def unknown_ledger_entities(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Entity names used in postings that the entity master does not list."""
    names = entity_master_header(spark, tables_dir).where(F.col("Name").isNotNull()).select(
        F.col("Name").alias("LevelName")
    ).distinct()
    names = bounded_broadcast(names, config.broadcast_row_limit)
    rows = _all_postings(spark, tables_dir, ["LevelName", "Amount", "dataPeriod"]).where(F.col("LevelName").isNotNull())
    unknown = rows.join(names, "LevelName", "left_anti")
    return unknown.groupBy("source", "LevelName").agg(
        F.count(F.lit(1)).alias("rows"),
        exact_total("Amount").alias("total"),
        F.min("dataPeriod").alias("first_period"),
        F.max("dataPeriod").alias("last_period"),
    )


def repeated_postings(spark, tables_dir) -> DataFrame:
    """Exact repeated export rows per source and entity: groups, extra rows and amount."""
    # Whole rows are known by the digest of their columns, each preceded by its length (null: -1).
    marked = [F.concat_ws(":", F.coalesce(F.length(text), F.lit(-1)), text) for text in (F.col(c).cast("string") for c in EXPORT_COLUMNS)]
    rows = _all_postings(spark, tables_dir, list(EXPORT_COLUMNS)).select(
        "source", "LevelName", "Amount", F.unhex(F.sha2(F.concat(*marked), 256)).alias("row")
    )
    groups = rows.groupBy("source", "LevelName", "Amount", "row").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= 2)
    return groups.groupBy("source", "LevelName").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum(F.col("k") - 1).cast("bigint").alias("extra_rows"),
        exact_total(F.col("Amount") * (F.col("k") - 1)).alias("extra_amount"),
    )


def _quality_checks() -> list[tuple[str, Column]]:
    """(check name, failing condition) of every posting check, in report order."""
    return [
        ("null_date", F.col("dataPeriod").isNull()),
        ("mid_month_date", F.dayofmonth("dataPeriod") != 1),
        ("null_entity", F.col("LevelName").isNull()),
        ("padded_entity", F.col("LevelName") != F.trim("LevelName")),
        ("null_amount", F.col("Amount").isNull()),
        ("zero_amount", F.col("Amount") == 0),
        ("null_partner", F.col("Partner").isNull()),
        ("null_flow", F.col("FlowAccount").isNull()),
    ]


def posting_quality_report(spark, tables_dir) -> DataFrame:
    """Rows failing each basic check per source; zero counts included."""
    rows = _all_postings(spark, tables_dir, ["dataPeriod", "LevelName", "Amount", "Partner", "FlowAccount"])
    checks = _quality_checks()
    counts = rows.groupBy("source").agg(
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in checks]
    )
    sources = rows.sparkSession.createDataFrame([(s,) for _, s in SOURCES], "source string")
    counts = sources.join(counts, "source", "left")
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("check"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("rows")) for n, _ in checks])
    )
    return counts.select("source", stacked.alias("c")).select("source", "c.check", "c.rows")


def posting_column_profile(spark, tables_dir, relative_error: float = 0.01) -> DataFrame:
    """Rows, nulls and approximate distinct values of every export column per source.

    Distinct counts are HyperLogLog++ estimates (``approx_count_distinct``);
    at a relative standard deviation of 1% they stay well inside 5%.
    """
    parts = []
    for table, source in SOURCES:
        df = read_table(spark, tables_dir, table)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in EXPORT_COLUMNS:
            aggs += [
                F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"n_{c}"),
                F.approx_count_distinct(F.col(f"`{c}`"), relative_error).alias(f"d_{c}"),
            ]
        wide = df.agg(*aggs)
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.col(f"`n_{c}`").cast("bigint").alias("nulls"),
                        F.col(f"`d_{c}`").cast("double").alias("distinct_estimate"),
                    )
                    for c in EXPORT_COLUMNS
                ]
            )
        )
        parts.append(
            wide.select(F.lit(source).alias("source"), F.col("_rows").alias("rows"), stacked.alias("p")).select(
                "source", "p.column", "rows", "p.nulls", "p.distinct_estimate"
            )
        )
    return union_layers(*parts)


def account_amount_quantiles(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG, accuracy: int = 10000):
    """Approximate 1st, 50th and 99th percentile of base-layer amounts per base account.

    ``percentile_approx`` returns amounts that occur in the group, within a
    rank error of 1/accuracy of the group's rows.
    """
    rows = base_layer(spark, tables_dir, "ledger_postings", config.layers.ledger_base, config).where(F.col("LC_Amount").isNotNull())
    q = F.percentile_approx("LC_Amount", [0.01, 0.5, 0.99], accuracy)
    return rows.groupBy("codeAcc").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "codeAcc",
        "rows",
        F.col("q")[0].cast("double").alias("p01"),
        F.col("q")[1].cast("double").alias("p50"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def intercompany_mismatch(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Company pairs whose mutual in-scope intercompany postings do not cancel in a month."""
    cons = _consolidation(spark, tables_dir, config)
    codes = bounded_broadcast(
        entity_codes(entity_master_header(spark, tables_dir)).select(F.col("Name").alias("LevelName"), "Code"),
        config.broadcast_row_limit,
    )
    rows = cons.ledger.where(
        (F.col("scope_in") > 0) & (F.col("intercoAccount") == "I") & F.col("Partner").isNotNull()
    ).join(codes, "LevelName")
    rows = rows.where(F.col("Code") != F.col("Partner")).select(
        F.trunc("dataPeriod", "month").alias("month"),
        F.least("Code", "Partner").alias("code_a"),
        F.greatest("Code", "Partner").alias("code_b"),
        (F.col("Code") < F.col("Partner")).alias("forward"),
        (F.col("LC_Amount") * F.col("scope_in")).alias("amount"),
    )
    pairs = rows.groupBy("month", "code_a", "code_b").agg(
        exact_total(F.when(F.col("forward"), F.col("amount"))).alias("amount_ab"),
        exact_total(F.when(~F.col("forward"), F.col("amount"))).alias("amount_ba"),
    )
    diff = (F.col("amount_ab") + F.col("amount_ba")).cast(TOTAL_TYPE)
    return pairs.select("month", "code_a", "code_b", "amount_ab", "amount_ba", diff.alias("difference")).where(
        F.col("difference") != 0
    )


def unflagged_partner_postings(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Postings with a partner that no usable partner flag covers."""
    cons = _consolidation(spark, tables_dir, config)
    unflagged = _unflagged("partner_keep", "eliminate") & F.col("Partner").isNotNull()
    ledger = cons.ledger.where(unflagged & (F.col("scope_in") > 0)).select(
        F.lit("ledger").alias("source"), "Period_Partner", "LC_Amount", F.col("scope_in").alias("times")
    )
    journal = cons.journal.where(unflagged).select(
        F.lit("journal").alias("source"), "Period_Partner", "LC_Amount", F.lit(1).alias("times")
    )
    return ledger.unionByName(journal).groupBy("source", "Period_Partner").agg(
        F.sum("times").cast("bigint").alias("rows"), _weighted_total(F.col("times")).alias("total")
    )


LAYER_QUERY_NAMES = (
    ("ledger_base_layer", "ledger_base"),
    ("ledger_out_of_scope_reversal", "ledger_reversal"),
    ("ledger_in_scope_layer", "ledger_in_scope"),
    ("ledger_intercompany_elimination", "ledger_elimination"),
    ("journal_base_layer", "journal_base"),
    ("journal_out_of_scope_reversal", "journal_reversal"),
    ("journal_intercompany_elimination", "journal_elimination"),
)


def labelled_layers(cons: Consolidation, weighted: bool = False) -> DataFrame:
    """The seven posting layers stacked, each row labelled by its layer name in ``layer``.

    With ``weighted`` each generated row appears once with its ``copies``.
    """
    c = cons.config.layers
    out, kept, eliminate = F.col("scope_out"), F.col("scope_in"), F.col("eliminate")
    names = [label for label, _ in LAYER_QUERY_NAMES]
    from_ledger = [
        LayerRow(F.lit(1), label=names[0]), LayerRow(out, c.ledger_reversal, negated=True, label=names[1]), LayerRow(kept, label=names[2]),
        *elimination_rows(c.ledger_elimination, kept * eliminate, names[3]),
    ]
    from_journal = [
        LayerRow(F.lit(1), label=names[4]), LayerRow(out, c.journal_reversal, negated=True, label=names[5]),
        *elimination_rows(c.journal_elimination, eliminate, names[6]),
    ]
    return layer_rows(cons.ledger, from_ledger, cons.config, weighted=weighted, label="layer").unionByName(
        layer_rows(cons.journal, from_journal, cons.config, weighted=weighted, label="layer")
    )


def layer_totals_by_month(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows and totals of each posting layer per accounting month."""
    rows = labelled_layers(_consolidation(spark, tables_dir, config), weighted=True)
    return rows.groupBy("layer", F.trunc("dataPeriod", "month").alias("month")).agg(
        F.sum(COPIES).cast("bigint").alias("rows"), _weighted_total(F.col(COPIES)).alias("total")
    )


def opening_balances_by_entity(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Opening balances summarised per entity, opening date and audit layer."""
    opening = _consolidation(spark, tables_dir, config).opening_balances()
    return opening.groupBy("LevelName", "dataPeriod", "D_AU").agg(
        F.count(F.lit(1)).alias("lines"), exact_total().alias("total")
    )


def opening_balances_calendar_shift(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Opening balances rolled forward by twelve calendar months instead of 365 days."""
    return _consolidation(spark, tables_dir, config).opening_balances(shift="months")


def opening_balances_null_dimensions(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Opening balances with typed columns and real nulls."""
    return _consolidation(spark, tables_dir, config).opening_balances(as_text_dimensions=False)


def opening_balances_year_end(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Year-end close: December balances only, as opening balances of 1 January."""
    december = _consolidation(spark, tables_dir, config).weighted_carry_forward_base().where(F.month("dataPeriod") == 12)
    return opening_balances(december, config, shift="year", weight=COPIES)


def consolidated_year_comparison(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Consolidated amounts per month, entity and account beside those of the same month a year earlier.

    Only months that both have postings and follow a month with postings a year
    earlier are compared. An account used in one of the two months only has a
    total of 0 in the other.
    """
    rows = _consolidation(spark, tables_dir, config).consolidated_rows(weighted=True).where(F.col("dataPeriod").isNotNull())
    keys = ("month", "LevelName", "codeAcc")
    sums = rows.groupBy(F.trunc("dataPeriod", "month").alias("month"), "LevelName", "codeAcc").agg(_weighted_total(F.col(COPIES)).alias("sum"))
    path = new_run_dir(spark, "consolidated_year_comparison")  # stored, so that the postings are read once
    sums.write.parquet(path)
    sums = spark.read.parquet(path)
    months = sums.select("month").distinct()
    compared = months.join(months.select(F.add_months("month", 12).alias("month")), "month", "left_semi")
    this_year = sums.select(*keys, F.col("sum").alias("total"), F.lit(None).cast(TOTAL_TYPE).alias("prior_total"))
    year_before = sums.select(F.add_months("month", 12).alias("month"), *keys[1:], F.lit(None).cast(TOTAL_TYPE).alias("total"), F.col("sum").alias("prior_total"))
    both = this_year.unionByName(year_before).join(compared, "month", "left_semi")
    both = both.groupBy(*keys).agg(exact_total("total").alias("total"), exact_total("prior_total").alias("prior_total"))
    return both.withColumn("change", (F.col("total") - F.col("prior_total")).cast(TOTAL_TYPE))
