"""The consolidation layers on small hand-made tables with odd rows, against DuckDB SQL."""

import pytest
from pyspark.sql import functions as F

from consoflow.operators import layers
from consoflow.operators.rollforward import union_layers
from consoflow.plans import consolidation
from consoflow.plans import consolidation_sql as csql
from consoflow.plans import reports, reports_sql
from consoflow.schemas import LAYER_COLUMNS
from tests.oracle import assert_same_rows, normalized
from tests.tables import write_tables

CASES = [
    (consolidation.ledger_base_layer, csql.LEDGER_BASE_LAYER_SQL),
    (consolidation.ledger_out_of_scope_reversal, csql.LEDGER_OUT_OF_SCOPE_REVERSAL_SQL),
    (consolidation.ledger_in_scope_layer, csql.LEDGER_IN_SCOPE_LAYER_SQL),
    (consolidation.ledger_intercompany_elimination, csql.LEDGER_INTERCOMPANY_ELIMINATION_SQL),
    (consolidation.journal_base_layer, csql.JOURNAL_BASE_LAYER_SQL),
    (consolidation.journal_out_of_scope_reversal, csql.JOURNAL_OUT_OF_SCOPE_REVERSAL_SQL),
    (consolidation.journal_intercompany_elimination, csql.JOURNAL_INTERCOMPANY_ELIMINATION_SQL),
    (consolidation.carry_forward_base, csql.CARRY_FORWARD_BASE_SQL),
    (consolidation.opening_balances_job, csql.OPENING_BALANCES_SQL),
    (consolidation.consolidation_run, csql.CONSOLIDATION_RUN_SQL),
    (reports.opening_balances_calendar_shift, csql.OPENING_BALANCES_CALENDAR_SHIFT_SQL),
    (reports.opening_balances_null_dimensions, csql.OPENING_BALANCES_NULL_DIMENSIONS_SQL),
    (reports.opening_balances_year_end, csql.OPENING_BALANCES_YEAR_END_SQL),
    (reports.consolidated_year_comparison, reports_sql.CONSOLIDATED_YEAR_COMPARISON_SQL),
    (reports.consolidated_totals, reports_sql.CONSOLIDATED_TOTALS_SQL),
    (reports.layer_totals_by_month, reports_sql.LAYER_TOTALS_BY_MONTH_SQL),
    (reports.elimination_by_account_pair, reports_sql.ELIMINATION_BY_ACCOUNT_PAIR_SQL),
    (reports.partner_elimination_summary, reports_sql.PARTNER_ELIMINATION_SUMMARY_SQL),
]


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_tables, job, sql):
    assert_same_rows(job(spark, small_tables), sql, small_tables)


def test_year_reports_on_many_postings(spark, sf_dir):
    assert assert_same_rows(reports.opening_balances_year_end(spark, sf_dir), csql.OPENING_BALANCES_YEAR_END_SQL, sf_dir)
    assert assert_same_rows(reports.consolidated_year_comparison(spark, sf_dir), reports_sql.CONSOLIDATED_YEAR_COMPARISON_SQL, sf_dir)


def test_base_layer_keeps_null_dates_and_names(spark, small_tables):
    base = consolidation.ledger_base_layer(spark, small_tables)
    assert base.count() == 11
    assert base.where(F.col("dataPeriod").isNull()).count() == 1
    assert base.where(F.col("LevelName").isNull()).count() == 1
    assert base.where(F.col("LevelName") == "Excluded Co").count() == 0


def test_conflicting_flags_keep_and_reverse(spark, small_tables):
    """Delta's March key is flagged both 1 and 0, so its posting is kept and reversed."""
    kept = consolidation.ledger_in_scope_layer(spark, small_tables).where(F.col("LevelName") == "Delta")
    reversed_ = consolidation.ledger_out_of_scope_reversal(spark, small_tables).where(F.col("LevelName") == "Delta")
    assert kept.count() == 1 and reversed_.count() == 1


def test_unusable_flag_neither_keeps_nor_reverses(spark, small_tables):
    for job in (consolidation.ledger_in_scope_layer, consolidation.ledger_out_of_scope_reversal):
        assert job(spark, small_tables).where(F.col("LevelName") == "Gamma").count() == 0


def test_eliminations_net_to_zero_and_double(spark, small_tables):
    legs = consolidation.ledger_intercompany_elimination(spark, small_tables)
    totals = legs.groupBy("Period_Level").agg(F.sum("LC_Amount").alias("t")).collect()
    assert totals and all(r["t"] == 0 for r in totals if r["t"] is not None)
    offset = legs.where(F.col("Partner") == "#")
    assert offset.count() * 2 == legs.count()
    assert {r["AccountCode"] for r in offset.collect()} <= {"R680L", "P606E"}


def test_repeated_partner_key_doubles_eliminations(spark, small_tables):
    """Code 200 is flagged twice for March, so Alpha's March posting is eliminated twice (4 legs)."""
    legs = consolidation.ledger_intercompany_elimination(spark, small_tables)
    assert legs.where(F.col("Period_Level") == "Alpha_2024_03").count() == 4


def test_carry_forward_keeps_total(spark, small_tables):
    base = consolidation.carry_forward_base(spark, small_tables).agg(F.sum("LC_Amount")).first()[0]
    opening = consolidation.opening_balances_job(spark, small_tables).agg(F.sum("LC_Amount")).first()[0]
    assert base == opening


def test_result_does_not_depend_on_partitioning(spark, small_tables):
    from consoflow.plans.consolidation import Consolidation, ConsolidationInputs

    inputs = ConsolidationInputs.from_tables(spark, small_tables)
    spread = ConsolidationInputs(
        ledger=inputs.ledger.repartition(5),
        journal=inputs.journal.repartition(3),
        entity_flags=inputs.entity_flags.repartition(4),
        partner_flags=inputs.partner_flags,
    )
    a = sorted(map(tuple, Consolidation.build(inputs).opening_balances().collect()))
    b = sorted(map(tuple, Consolidation.build(spread).opening_balances().collect()))
    assert a == b


def test_one_pass_gives_the_rows_of_the_single_layers(spark, small_tables):
    cons = consolidation.Consolidation.build(consolidation.ConsolidationInputs.from_tables(spark, small_tables))
    single = union_layers(cons.ledger_in_scope(), cons.ledger_elimination(), cons.journal_base(), cons.journal_reversal(), cons.journal_elimination())
    generated = normalized(map(tuple, cons.consolidated_rows().collect()))
    assert generated == normalized(map(tuple, single.select(*LAYER_COLUMNS).collect()))
    weighted = cons.consolidated_rows(weighted=True)
    assert weighted.agg(F.max("copies")).first()[0] > 1
    copies = F.array_repeat(F.struct(*LAYER_COLUMNS), F.col("copies").cast("int"))
    assert normalized(map(tuple, weighted.select(F.explode(copies).alias("r")).select("r.*").collect())) == generated
    labelled = reports.labelled_layers(cons)
    for name, method in reports.LAYER_QUERY_NAMES:
        assert normalized(map(tuple, labelled.where(F.col("layer") == name).drop("layer").collect())) == normalized(map(tuple, getattr(cons, method)().collect()))


def test_copies_are_made_in_steps(spark, monkeypatch):
    monkeypatch.setattr(layers, "_STEP", 3)
    rows = spark.createDataFrame([(1, 1), (2, 3), (3, 4), (4, 20)], "id int, times int")
    assert {row.id: row["count"] for row in layers._repeated(rows, F.col("times")).groupBy("id").count().collect()} == {1: 1, 2: 3, 3: 4, 4: 20}
