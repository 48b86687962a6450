"""Billing payloads: JSON text to organizations, revenues and service days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = (
    "count double, day_sum decimal(18,2), reputation_sum decimal(18,2), "
    "features struct<premium:double, reputation:double>"
)


def parse_billing(data: Column) -> dict[str, Column]:
    """Parse a billing payload into its five figures, keyed by output column.

    ``valid`` is false when the text is not a JSON object, and then every
    other figure is NULL.  An absent ``count`` means one organization; an
    explicit null means none.  Missing revenues and service days are 0.
    """
    # The parser stops after the first value of a text, so the text is parsed as the only element of a list, and
    # again as a field of an object: nothing can follow the payload and close both.
    listed = F.try_parse_json(F.concat(F.lit("["), data, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"data":'), data, F.lit("}")))
    valid = held.isNotNull() & _is_object(listed, "$[0]") & F.try_variant_get(listed, "$[1]", "variant").isNull()
    keys = F.json_object_keys(data)
    parsed = F.from_json(data, PAYLOAD_SCHEMA)
    has_count = F.array_contains(keys, "count")
    orgs = F.when(~has_count, F.lit(1)).otherwise(F.coalesce(parsed["count"], F.lit(0.0))).cast("bigint")
    features = _is_object(listed, "$[0].features")

    def money(name: str) -> Column:
        return F.coalesce(parsed[name], F.lit(0).cast("decimal(18,2)"))

    def days(name: str) -> Column:
        return F.coalesce(parsed["features"][name], F.lit(0.0)).cast("bigint")

    figures = {
        "orgs": orgs,
        "day_sum": money("day_sum"),
        "reputation_sum": money("reputation_sum"),
        "has_features": features,
        "premium_days": days("premium"),
        "reputation_days": days("reputation"),
    }
    valid = F.coalesce(valid, F.lit(False))
    return {"valid": valid, **{k: F.when(valid, v) for k, v in figures.items()}}


def _is_object(parsed: Column, path: str) -> Column:
    kind = F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))
    return F.coalesce(kind.startswith("OBJECT"), F.lit(False))


def main_service_days(day_sum: Column, reputation_sum: Column, premium_days: Column, reputation_days: Column) -> Column:
    """Days of the service that earned more: premium when its revenue is larger, else reputation (a tie goes to reputation)."""
    return F.when(day_sum > reputation_sum, premium_days).otherwise(reputation_days)


def service_end(start: Column, days: Column, floor: int = 30) -> dict[str, Column]:
    """The service term raised to at least ``floor`` days, whether it was raised, and the end date."""
    raised = days < F.lit(floor)
    term = F.when(raised, F.lit(floor)).otherwise(days).cast("bigint")
    return {"service_days": term, "term_raised": raised, "end_date": F.date_add(start, term.cast("int"))}
