"""Entry points for loading and validating uploads.

By default, each reads the `upload_file` table, which stores a delimiter and header flag per file. If `folder`
is given, it reads the files there instead, using the `has_header`, `delimiter` and `encoding` arguments.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.plans.run import PERIOD_END, SERVICE_USER, RunContext
from claimloom.uploads import lists
from claimloom.uploads.loading import Target, load_delimited, load_lines
from claimloom.uploads.matching import match_members

MALFORMED_CONTACTS_TABLE = "malformed_contact"
