"""Generate and repair SQL for routed questions with a model, and execute it against each domain's own tables."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from askframe.operators.frames import union_all
from askframe.sources.scratch import snapshot
from askframe.sources.warehouse import REJECT_REASON_COLUMN, Warehouse

QUESTION_RESULTS = "question_results"
