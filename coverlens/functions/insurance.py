"""SQL expressions over ledger line and contract columns."""

from collections.abc import Mapping, Sequence

from coverlens.functions.sql import is_in, literal
from coverlens.functions.text import flag
from coverlens.settings import DS_REASONS, UNIFIED_ZONES

IS_PREMIUM = "line_kind = 'P'"
IS_CLAIM = "line_kind = 'S'"
IS_CANCELLED = "status_code = 'S'"

# The price zone qualified by its zone model, such as 'M1/2'; null if either part is null.
MODEL_ZONE = "concat(zone_model, '/', zone_code)"


def unified_zone(zone_mapping: Mapping[str, str] = UNIFIED_ZONES) -> str:
    """Map a model-specific zone to its model-independent zone, or null if it is unmapped."""
    cases = " ".join(
        f"WHEN zone_model = {literal(model)} AND zone_code = {literal(code)} THEN {literal(zone)}"
        for (model, _, code), zone in (
            (old.partition("/"), new) for old, new in zone_mapping.items()
        )
    )
    return f"CASE {cases} END" if zone_mapping else "string(NULL)"


def terminated_for(reasons: Sequence[str] = DS_REASONS) -> str:
    """Return 1 if the contract was terminated for one of ``reasons``, else 0."""
    return flag(f"terminated = 1 AND {is_in('termination_reason', reasons)}")
