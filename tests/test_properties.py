"""Layer sizes and totals on random small inputs, against a plain-Python count.

Postings and flags are generated from small made-up value sets so that
null keys, repeated keys and unusable flags occur often.
"""

from datetime import date
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from consoflow.plans.consolidation import Consolidation, ConsolidationInputs
from tests.tables import EXPORT_SCHEMA, posting

ENTITIES = ["A", "B", "Excluded Co", None]
MONTHS = [date(2024, 1, 1), date(2024, 2, 1), date(2019, 1, 1), None]
PARTNERS = ["1", "2", None]
FLOWS = [None, "F10"]
FLAGS = [0.0, 1.0, 0.5, None]

postings = st.lists(
    st.tuples(
        st.sampled_from(MONTHS),
        st.sampled_from(ENTITIES),
        st.sampled_from(PARTNERS),
        st.sampled_from(FLOWS),
        st.integers(-50, 50),
    ),
    max_size=12,
)


def _key(name, month):
    return None if name is None or month is None else f"{name}_{month:%Y_%m}"


entity_keys = st.sampled_from([_key(e, m) for e in ["A", "B"] for m in MONTHS[:2]] + [None])
partner_keys = st.sampled_from([_key(p, m) for p in ["1", "2"] for m in MONTHS[:2]] + [None])
entity_flags = st.lists(st.tuples(entity_keys, st.sampled_from(FLAGS)), max_size=8)
partner_flags = st.lists(st.tuples(partner_keys, st.sampled_from(FLAGS)), max_size=8)


def _count(flags, key, value):
    return sum(1 for k, f in flags if k == key and f == value)


def expected(ledger, journal, eflags, pflags):
    """Row count and total of each posting layer, counted directly."""
    out = {}

    def base(rows):
        kept = []
        for m, e, p, fl, amt in rows:
            if m is not None and m < date(2020, 4, 1):
                continue
            if e == "Excluded Co":
                continue
            kept.append((_key(e, m), _key(p, m), amt))
        return kept

    def add(name, n, amt):
        rows, total = out.get(name, (0, 0))
        out[name] = (rows + n, total + n * amt)

    for k, pk, amt in base(ledger):
        n0, n1 = _count(eflags, k, 0.0), _count(eflags, k, 1.0)
        e1 = _count(pflags, pk, 1.0)
        add("base", 1, amt)
        add("reversal", n0, -amt)
        add("in_scope", n1, amt)
        add("elimination", 2 * n1 * e1, 0)
    for k, pk, amt in base(journal):
        n0 = _count(eflags, k, 0.0)
        e1 = _count(pflags, pk, 1.0)
        add("journal_reversal", n0, -amt)
        add("journal_elimination", 2 * e1, 0)
    return out


def _rows(spec):
    return [posting(m, e, "P100" if fl else "R500", partner=p, flow=fl, amount=str(a)) for m, e, p, fl, a in spec]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(postings, postings, entity_flags, partner_flags)
def test_layer_sizes_and_totals(spark, ledger, journal, eflags, pflags):
    inputs = ConsolidationInputs(
        ledger=spark.createDataFrame(_rows(ledger), EXPORT_SCHEMA),
        journal=spark.createDataFrame(_rows(journal), EXPORT_SCHEMA),
        entity_flags=spark.createDataFrame(eflags, "Period_Level string, ConsoFlagFinal double"),
        partner_flags=spark.createDataFrame(pflags, "Period_Partner string, ConsoFlag double"),
    )
    cons = Consolidation.build(inputs)
    layers = {
        "base": cons.ledger_base(),
        "reversal": cons.ledger_reversal(),
        "in_scope": cons.ledger_in_scope(),
        "elimination": cons.ledger_elimination(),
        "journal_reversal": cons.journal_reversal(),
        "journal_elimination": cons.journal_elimination(),
    }
    want = expected(ledger, journal, eflags, pflags)
    for name, df in layers.items():
        got = df.agg({"LC_Amount": "sum", "*": "count"}).first()
        n, total = want.get(name, (0, 0))
        assert got["count(1)"] == n, name
        assert (got["sum(LC_Amount)"] or Decimal(0)) == Decimal(total), name
