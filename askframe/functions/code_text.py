"""Extract plotting code from a model's reply. The code is never executed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, regexp_extract_all, struct, when


def plotting_code(reply: Column) -> Column:
    """Return a struct of ``found_in`` and ``code``, or null if the reply contains no code.

    Prefers the first fenced Python block, then the first fenced block with no language tag, then the whole reply if
    it contains an import and mentions Matplotlib.
    """
    candidates = {
        "python_fence": _extract_first_code_block(reply, "python"),
        "bare_fence": _extract_first_code_block(reply, ""),
        "whole_text": when(
            reply.contains("import") & reply.rlike("plt|matplotlib"), reply
        ),
    }
    return coalesce(
        *(
            when(
                code.isNotNull(),
                struct(lit(location).alias("found_in"), code.alias("code")),
            )
            for location, code in candidates.items()
        )
    )


def _extract_first_code_block(reply: Column, language: str) -> Column:
    return get(regexp_extract_all(reply, lit(rf"(?s)```{language}\n(.*?)```")), 0)
