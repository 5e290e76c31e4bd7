"""Run parameters of the consolidation job.

Every constant the job uses lives in one frozen object so that a run can be
re-parameterised (another cutoff, another excluded entity, another forecast
scenario) without touching the transforms.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class LayerCodes:
    """Audit-layer codes (column ``D_AU``) of the posting layers."""

    ledger_base: str = "0LIA01"
    ledger_reversal: str = "1LIA05"
    ledger_in_scope: str = "0LIA01_1LIA05"  # output name only; rows keep D_AU 0LIA01
    ledger_elimination: str = "2ELI10"
    journal_base: str = "1IFRS000"
    journal_reversal: str = "1IFRS001"
    journal_elimination: str = "1IFRS002"
    carry_forward_base: str = "F00_fromFxx_prev"
    opening_balances: str = "F00_fromFxx"


@dataclass(frozen=True)
class ConsolidationConfig:
    """Parameters of one consolidation run; the defaults are the planning run."""

    # Postings dated before this day are not part of the run (inclusive start).
    cutoff: date = date(2020, 4, 1)
    # Entities removed by exact name before any layer is built.
    excluded_entities: tuple[str, ...] = ("Excluded Co",)
    # Scenario stamped on every posting (column D_SC).
    scenario: str = "FC20 (3+9)"
    # Calendar year whose balances are not carried forward.
    final_year: int = 2025
    # Carry-forward step in days; see ``opening_balances_calendar_shift`` for
    # the twelve-month alternative.
    carry_forward_days: int = 365
    # Monthly calendar of the default entity flag grid, both ends included.
    flag_calendar_start: date = date(2019, 9, 1)
    flag_calendar_end: date = date(2024, 12, 1)
    # Offset accounts of the elimination leg: income statement (no flow) and
    # balance sheet (with flow), and the partner code that leg carries.
    offset_account_no_flow: str = "R680L"
    offset_account_with_flow: str = "P606E"
    offset_partner: str = "#"
    # Labels of the opening-balance rows.
    opening_flow: str = "F00"
    opening_interco: str = "C"
    opening_account_suffix: str = "_F00_CH"
    # Prefix of every written output name.
    output_prefix: str = "BP2025_"
    layers: LayerCodes = field(default_factory=LayerCodes)
    # A lookup table is broadcast only when it has at most this many rows;
    # larger ones go through a shuffled join (AQE handles skewed keys).
    broadcast_row_limit: int = 2_000_000
    # Outputs of a run written at the same time (each is its own Spark job).
    concurrent_outputs: int = 3

    def output_name(self, layer: str) -> str:
        return f"{self.output_prefix}{layer}"


DEFAULT_CONFIG = ConsolidationConfig()
