"""Entry points for running payment reports and exports against a folder of tables."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.csv_format import csv_header, csv_line
from claimloom.payments import corrections, extracts, overpayments, remittance, totals
from claimloom.plans.lineage import materialize
from claimloom.plans.run import PERIOD_END, SERVICE_USER, RunContext
from claimloom.sources.exports import write_csv_lines
from claimloom.uploads.lists import get_requested_claim_numbers
from claimloom.worklists.replacements import find_claim_families

AMOUNT_EXPORT = "result_amount_export"
