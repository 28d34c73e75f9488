"""Account state, paisa-exact reconciliation and lending risk tables on Apache Spark."""

__version__ = "0.1.0"
