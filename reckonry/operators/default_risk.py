"""Predict the probability that a new loan exceeds 30 days past due within its first 120 days.

The model is a logistic regression on features known at disbursal. Loan terms come from the
disbursal event itself, so a later restructuring cannot cause target leakage.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reckonry.functions.expressions import literal
from reckonry.operators.portfolio import with_channel
from reckonry.storage.scratch import materialize

HORIZON_DAYS = 120

# Features are centred on a typical loan, whose values are also used to impute nulls. They are
# rounded so that similar loans aggregate into one weighted training row.
_NUMERIC_FEATURES = {
    "rate_percent": "round(interest_rate_bps / 25) / 4 - 20",
    "principal_doublings": "round(log2(principal_paise / 4e6))",
    "tenure_doublings": "round(log2(tenure_months / 6))",
}
_CATEGORICAL_FEATURES = ("product_code", "lender_id", "channel")
_FEATURES = [*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES]
_MAX_FEATURE_VALUE = 50
_PRIOR_WEIGHT = 40.0
_CELLS_PER_TASK = 100_000


def build_labelled_loans(
    milestones: DataFrame,
    loans_at_disbursal: DataFrame,
    applications: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return each loan's features and label. ``defaulted`` is null until the horizon is reached."""
    loan_terms = with_channel(loans_at_disbursal, applications).select(
        "loan_id",
        "interest_rate_bps",
        "principal_paise",
        "tenure_months",
        *_CATEGORICAL_FEATURES,
    )
    horizon_end = f"disbursal_date + {HORIZON_DAYS}"
    labels = milestones.filter(
        "NOT is_cancelled_cooling_off AND disbursal_date IS NOT NULL AND first_due_date IS NOT NULL"
    ).selectExpr(
        "loan_id",
        "disbursal_date",
        f"if({horizon_end} <= {literal(run_date)}, (first_dpd31_date <= {horizon_end}) IS TRUE, NULL) "
        "AS defaulted",
    )
    return labels.join(loan_terms, "loan_id", "left").selectExpr(
        *labels.columns,
        *_CATEGORICAL_FEATURES,
        *(
            f"greatest(least(coalesce({expr}, 0), {_MAX_FEATURE_VALUE}), -{_MAX_FEATURE_VALUE}) {name}"
            for name, expr in _NUMERIC_FEATURES.items()
        ),
    )


def score_new_loans(loans: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on `build_labelled_loans` rows disbursed before the cutoff date and score the rest."""
    loans = materialize(loans)
    is_new = f"disbursal_date >= {literal(cutoff_date)}"
    training_data = materialize(
        loans.filter(f"NOT {is_new} AND defaulted IS NOT NULL")
        .groupBy(*_FEATURES, F.expr("double(defaulted) AS label"))
        .count()
    )
    num_rows, num_examples, num_defaults = training_data.selectExpr(
        "count(*)", "coalesce(sum(count), 0)", "coalesce(sum(count * label), 0)"
    ).first()

    new_loans = loans.filter(is_new)
    if num_defaults in (0, num_examples):
        probability = lit((num_defaults + 1) / (num_examples + 2))
    else:
        hasher = FeatureHasher(
            inputCols=_FEATURES, outputCol="features", numFeatures=1024
        )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_WEIGHT / num_examples,
            standardization=False,
            tol=1e-5,
        )
        # A fixed row order makes floating-point sums, and therefore the scores, deterministic.
        partitioned = training_data.repartition(
            num_rows // _CELLS_PER_TASK + 1, *_FEATURES
        )
        model = estimator.fit(
            hasher.transform(partitioned.sortWithinPartitions(*_FEATURES, "label"))
        )
        new_loans = model.transform(hasher.transform(new_loans))
        probability = F.round(vector_to_array("probability")[1], 6)
    return new_loans.select(
        "loan_id",
        "disbursal_date",
        "defaulted",
        probability.alias("default_probability"),
    )
