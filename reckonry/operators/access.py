"""Role-based access: finance sees all data, analysts see pseudonymized data for their own unit."""

from pyspark.sql import DataFrame

from reckonry.errors import ReckonryError
from reckonry.functions.expressions import literal

FINANCE_ROLE = "finance"


def pseudonymize(identifier: str, secret: str) -> str:
    """Return SQL for a deterministic token that cannot be linked to its id without the secret.

    A very short id may appear in its own hex digest, which is then mapped to a non-hex alphabet.
    """
    if not secret:
        raise ReckonryError(
            "pseudonyms need a secret: without one, guessing ids would undo them"
        )
    digest = f"sha2(concat({literal(secret)}, sha2({identifier}, 256)), 256)"
    translated_digest = f"translate({digest}, '0123456789abcdef', 'GHIJKLMNOPQRSTUV')"
    return f"if(contains({digest}, {identifier}), {translated_digest}, {digest})"


def movements_by_role(movements: DataFrame, secret: str) -> DataFrame:
    """Return a row per movement and authorized role. Filter on ``viewer_role`` to serve a role."""
    is_finance = f"viewer_role = '{FINANCE_ROLE}'"
    return (
        movements.selectExpr("*", f"{pseudonymize('customer_id', secret)} AS token")
        .selectExpr(
            "*",
            f"explode(array('{FINANCE_ROLE}', business_unit || '_analyst')) viewer_role",
        )
        .selectExpr(
            "viewer_role",
            "item_id",
            "business_unit",
            "vendor",
            "business_date",
            "movement_type",
            "amount_paise",
            f"if({is_finance}, customer_id, NULL) AS customer_id",
            f"if({is_finance}, payment_ref, NULL) AS payment_ref",
            f"if({is_finance}, NULL, token) AS customer_token",
        )
    )
