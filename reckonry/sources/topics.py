"""Event topics and the payload fields declared by their producers.

Every payload is ``{customer_id, data, state}``: ``data`` holds the change and ``state`` holds the
full entity after the change. A field's type is derived from its name.
"""

from dataclasses import dataclass

from reckonry.functions.parsing import integer, iso_date, utc_time

UNITS = ("lending", "insurance", "recharge", "customer")
_INTEGER_SUFFIXES = ("_paise", "_bps", "_months", "_no", "_count", "_version")


@dataclass(frozen=True)
class Topic:
    name: str
    data: tuple[str, ...]
    state: tuple[str, ...]

    @property
    def unit(self) -> str:
        return self.name.split(".")[0]

    @property
    def condition(self) -> str:
        """SQL predicate that filters raw events to this topic and its business unit."""
        return f"(business_unit = '{self.unit}' AND topic = '{self.name}')"


def get_json_type(field: str) -> str:
    """Return the type used to parse a JSON field. Consent fields accept only JSON booleans."""
    return "boolean" if field.startswith("consent_") else "string"


def cast_field(field: str, expr: str) -> str:
    """Return SQL that casts a string expression to the type implied by the field's suffix."""
    if field.endswith(_INTEGER_SUFFIXES):
        return integer(expr)
    if field.endswith("_date"):
        return iso_date(expr)
    if field.endswith("_at"):
        return utc_time(expr)
    return expr


def _fields(names: str) -> tuple[str, ...]:
    return tuple(names.split())


LOANS = Topic(
    "lending.loan.events",
    data=_fields("amount_paise payment_ref installment_no lender_id"),
    state=_fields(
        """loan_id application_id customer_id lender_id product_code status principal_paise
        processing_fee_paise net_disbursed_paise interest_rate_bps apr_bps tenure_months emi_paise
        disbursed_at first_emi_date maturity_date closed_at written_off_at
        outstanding_principal_paise next_emi_date next_emi_paise schedule_version installments"""
    ),
)
INSTALLMENT_FIELDS = _fields(
    """installment_no due_date principal_due_paise interest_due_paise emi_due_paise paid_paise
    fully_paid_at bounce_count last_bounce_reason"""
)
APPLICATIONS = Topic(
    "lending.loan_application.events",
    data=_fields("requested_amount_paise product_code channel"),
    state=_fields(
        """product_code channel lender_id status requested_amount_paise requested_tenure_months
        approved_amount_paise approved_tenure_months approved_rate_bps rejection_reason
        submitted_at decided_at accepted_at disbursed_at closed_at loan_id"""
    ),
)
POLICIES = Topic(
    "insurance.policy.events",
    data=_fields("premium_paise payment_ref insurer_id"),
    state=_fields(
        "status insurer_id sum_assured_paise start_date end_date next_premium_date"
    ),
)
CLAIMS = Topic(
    "insurance.claim.events",
    data=_fields("claim_amount_paise policy_id"),
    state=_fields("status approved_amount_paise settled_at"),
)
ORDERS = Topic(
    "recharge.order.events",
    data=_fields("amount_paise payment_ref gateway operator plan_id"),
    state=_fields("status refund_paise failure_reason"),
)
_PROFILE_FIELDS = _fields(
    "kyc_status consent_marketing consent_data_sharing city phone_token"
)
PROFILES = Topic("customer.profile.events", data=_PROFILE_FIELDS, state=_PROFILE_FIELDS)

TOPICS = (LOANS, APPLICATIONS, POLICIES, CLAIMS, ORDERS, PROFILES)
