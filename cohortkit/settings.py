"""Study parameters.

The defaults are the values of the panic-disorder (ICD-10-CM F41.0) study the
library was built for; every job takes them as arguments so another cohort,
window or code list needs no code change.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class CohortSettings:
    """How the diagnosis cohort and its features are selected."""

    code_system: str = "ICD-10-CM"
    codes: tuple[str, ...] = ("F41.0",)
    # Coding window of the qualifying billing accounts, both ends inclusive (yyyyMMdd).
    window_start: int = 20210328
    window_end: int = 20230228
    min_accounts: int = 2
    # Study end: vitals on or before it; medications and procedures strictly before it.
    cutoff: int = 20230228
    # Frailty index attribute and an optional cutoff for it (None: latest ever).
    frailty_attribute: str = "FRAILTY"
    frailty_cutoff: int | None = None
    # Medication classes: output column and the generic-name term that sets it.
    medication_classes: tuple[tuple[str, str], ...] = (
        ("LAMA", "tiotropium"),
        ("LABA", "salmeterol"),
        ("ICS", "budesonide"),
    )
    excluded_route_term: str = "nasal"
    # Procedure categories in match order: category and the name term that marks it.
    procedure_categories: tuple[tuple[str, str], ...] = (
        ("CT Chest", "CT Chest"),
        ("PFT", "Pulmonary Function"),
    )
    # Follow-up window of the visit job, both ends inclusive.
    followup_start: int = 20230301
    followup_end: int = 20240229
    # Pattern matching on drug and procedure names ignores letter case.
    ignore_case: bool = True
    # Raise instead of returning NULL when a chosen frailty text cannot be split.
    strict_frailty: bool = False

    def with_(self, **changes) -> CohortSettings:
        return replace(self, **changes)


@dataclass(frozen=True)
class FlowsheetSettings:
    """How received vital-sign documents become flowsheet rows."""

    vitals_document_type: int = 51
    link_data_types: tuple[int, ...] = (7,)
    row_id_type_label: str = "FlowsheetRowId"
    lower: int | None = None
    upper: int | None = None

    def with_(self, **changes) -> FlowsheetSettings:
        return replace(self, **changes)


DEFAULT_COHORT = CohortSettings()
DEFAULT_FLOWSHEET = FlowsheetSettings()

FLAG_COLUMNS: tuple[str, ...] = ("LAMA", "LABA", "ICS", "CTChestPerformed", "PFTPerformed")
