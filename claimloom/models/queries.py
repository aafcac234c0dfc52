"""Entry points for model training and scoring over a folder of tables.

Each trains on data before `train_before`, which defaults to the first day of the run time's month. Later data
is returned with both its score and its known outcome, so the model can be evaluated on a holdout set.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.models import pricing, risk, volume
from claimloom.plans.run import PERIOD_END, start_of_day

# Claims received within this many days may still be decided on time, so their outcome is treated as unknown.
OUTCOME_LAG_DAYS = 15


def _resolve_training_cutoff(run_time: datetime, train_before: date | None) -> date:
    return train_before or run_time.date().replace(day=1)


def _split(
    claims: DataFrame, run_time: datetime, train_before: date | None
) -> tuple[DataFrame, DataFrame]:
    is_training = F.col("received_date") < F.lit(
        _resolve_training_cutoff(run_time, train_before)
    )
    return claims.filter(is_training), claims.filter(~is_training)
