"""Split SQL script files of any size into statements in parallel.

A semicolon terminates a statement unless it is inside a quote, a comment or COPY data, which depends on all preceding
text. Files are therefore first split into line-aligned chunks. Each chunk computes its final lexer state for every
possible start state, and chaining these transitions through a file resolves each chunk's actual start state without
rereading the text. A chunk is split only once, assuming it starts on a statement boundary: parsing from any other
state usually resynchronizes with that default split within a statement or two.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from askframe.operators.frames import compute_once
from askframe.sources.scratch import snapshot
from askframe.sources.tables import broadcast_if_small

CHUNK_CHARS = 1 << 20
MAX_STATEMENT_CHARS = 64 << 20

# Sentinel used as the last element of ``place`` for a statement that spans multiple chunks.
SPANNING_POSITION = 2**62

COPY_HEADER = r"(?i:(?<![^\n])COPY [^\n;]*?\bFROM ++stdin\b[^\n;]*+;)[^\n]*+"
COPY_END = r"\n\\\.\r?(?=\n|\z)"

# Lexer states at the end of a line: top level, or inside one of four quote types, a block comment or a COPY block.
_GENERIC_COPY_HEADER = "COPY any FROM stdin;"
_CLOSING_DELIMITERS = {
    "'": "'",
    '"': '"',
    "`": "`",
    "$$": "$",
    "/*": "*/",
    _GENERIC_COPY_HEADER: "\n\\.",
}
_LEXER_STATES = ["", *_CLOSING_DELIMITERS]
_IN_STATEMENT = " "

# If parsing has not resynchronized with the default split after this many statements, parse the whole chunk.
_RESYNC_STATEMENTS = 8

# A quote is stray if its literal would cross into another statement and is not delimited like a value.
_STRING_LITERAL = r"'(?:[^']++|'')*+'"
_NON_SEPARATOR = r"[^\s,;:)]"
_BOUNDARY = r";(?=\s*+(?i:INSERT\s++INTO\s|CREATE\s|COPY\s|--|/\*|\z))"
_VALID_STRING_LITERAL = rf"(?<!\w\w){_STRING_LITERAL}(?!{_NON_SEPARATOR})|'(?:[^';]++|''|(?!{_BOUNDARY});)*+'"
_DOLLAR_QUOTE = r"\$\w*+\$"
_QUOTED_OR_COMMENT = rf"""{_VALID_STRING_LITERAL}|"[^"]*+"|`[^`]*+`|(?<![\w$]){_DOLLAR_QUOTE}.*?{_DOLLAR_QUOTE}|--[^\n]*+|/\*.*?\*/"""
_UNQUOTED_TEXT = (
    rf"""[^'"`$/;\n-]++|\n|-(?!-)|/(?!\*)|(?<=[\w$])\$|(?!{_DOLLAR_QUOTE})\$"""
)
_BODY = rf"(?:(?!{COPY_HEADER})(?:{_UNQUOTED_TEXT}|{_QUOTED_OR_COMMENT}))*+"
_TERMINATOR = rf";|{COPY_HEADER}(?:(?!{COPY_END})\n[^\n]*+)*+{COPY_END}"

# _STATEMENT assumes an unclosed quote may be closed in a later chunk; _FINAL_STATEMENT treats it as stray.
_STATEMENT = rf"{_BODY}(?:{_TERMINATOR}|(?={_STRING_LITERAL}).*?{_BOUNDARY})"
_FINAL_STATEMENT = rf"{_BODY}(?:{_TERMINATOR}|'.*?{_BOUNDARY})"


def read_statements(
    spark: SparkSession,
    path: str,
    chunk_chars: int = CHUNK_CHARS,
    max_chars: int = MAX_STATEMENT_CHARS,
) -> DataFrame:
    """Return each statement's ``file``, position (``place``) and ``text``, including leading comments and semicolon.

    A quote ends at the next matching delimiter: doubled quotes stay in the literal and backslashes are not escapes.
    Comments do not nest. After a stray single quote, parsing resumes at the next INSERT, CREATE, COPY or comment. A long
    COPY block is returned as multiple rows with the same ``place``, each starting with the COPY header. ``is_cut`` flags
    the truncated text of an unterminated statement or block, or of a statement longer than ``max_chars``. Each line
    must fit in memory.
    """
    default_split = regexp_extract_all("text", lit(rf"(?s)\G{_STATEMENT}"), 0)
    chunks = compute_once(
        _read_chunks(spark, path, chunk_chars), "statements", default_split
    )
    tail_start = aggregate(
        "statements", lit(1), lambda acc, statement: acc + octet_length(statement)
    )
    chunks = compute_once(
        chunks, "tail", substr(col("text").cast("binary"), tail_start).cast("string")
    )
    remainders = zip_with(
        lit(_LEXER_STATES), lit(["", *_CLOSING_DELIMITERS.values()]), _chunk_remainder
    )
    chunks = chunks.withColumns(
        {
            "outcomes": transform(remainders, _end_state),
            "closes_badly": concat(lit("'"), "text").rlike(
                rf"\A{_STRING_LITERAL}{_NON_SEPARATOR}"
            ),
            "size": octet_length("text"),
        }
    )
    chunks = snapshot(chunks.drop("text"))
    chunk_states = broadcast_if_small(
        snapshot(_resolve_chunk_states(chunks.drop("statements", "tail"), max_chars))
    )
    chunks = chunks.join(chunk_states, ["file", "chunk"])

    has_fragments = _is_in_statement(col("open_before")) | _is_in_statement(
        col("open_after")
    )
    ordered_texts = sort_array(collect_list(struct("chunk", "text")))["text"]
    grouped_fragments = (
        _pieces(chunks.filter(has_fragments)).filter("is_part").groupBy("file", "place")
    )
    reassembled = grouped_fragments.agg(
        array_join(ordered_texts, ""), bool_or("is_cut")
    )
    return (
        _pieces(chunks)
        .filter("NOT is_part")
        .select("file", "place", "text", "is_cut")
        .union(reassembled)
    )


def _read_chunks(spark: SparkSession, path: str, chunk_chars: int) -> DataFrame:
    """Read files as ``text`` chunks that end before a newline. ``chunk`` is [file split offset, sequence number]."""

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_numbers = itertools.count()
        last_split = None
        for batch in batches:
            files, splits, lines = batch.columns
            size_buckets = (
                np.cumsum(pc.binary_length(lines).to_numpy() + 1) // chunk_chars
            )
            chunk_keys = np.array(
                [files.dictionary_encode().indices, splits, size_buckets]
            )
            boundaries = [
                0,
                *np.flatnonzero(np.diff(chunk_keys).any(axis=0)) + 1,
                len(batch),
            ]
            for start, stop in itertools.pairwise(boundaries):
                file = files[start].as_py()
                split = splits[start].as_py()
                prefix = "" if split == 0 and (file, split) != last_split else "\n"
                text = prefix + "\n".join(
                    lines[start:stop].to_numpy(zero_copy_only=False)
                )
                last_split = (file, split)
                yield pa.record_batch(
                    {
                        "file": [file],
                        "chunk": [[split, next(chunk_numbers)]],
                        "text": [text],
                    }
                )

    lines = spark.read.text(path, lineSep="\n")
    lines = lines.select(
        "_metadata.file_path", "_metadata.file_block_start", make_valid_utf8("value")
    )
    return lines.mapInArrow(
        build_chunks, "file string, chunk array<bigint>, text string"
    )


def _chunk_remainder(mark: Column, needed: Column) -> Column:
    """Return the text after a chunk's complete statements, prefixed with a semicolon if there are any.

    ``mark`` is the lexer start state. If it is empty, the precomputed ``statements`` and ``tail`` apply. If the chunk
    does not contain the closing delimiter ``needed``, the state cannot change and only ``mark`` is returned.
    """
    prefixed_text = concat(mark, "text")
    default_remainder = concat(lit(";"), "tail")

    def try_resync(max_statements: int) -> Column:
        consumed = regexp_extract(
            prefixed_text, rf"(?s)\A(?:{_STATEMENT}){{1,{max_statements}}}+", 0
        )
        end = octet_length(consumed) - octet_length(mark)
        return _evaluate_once(
            end,
            lambda end: when(end <= 0, prefixed_text).when(
                _count_statements_before(end).isNotNull(), default_remainder
            ),
        )

    return coalesce(
        when(
            mark == "",
            when(size("statements") > 0, default_remainder).otherwise(prefixed_text),
        ),
        when(~contains("text", needed), mark),
        try_resync(1),
        try_resync(_RESYNC_STATEMENTS),
        regexp_replace(prefixed_text, rf"(?s)\A(?:{_STATEMENT})++", ";"),
    )


def _count_statements_before(end: Column) -> Column:
    """Count the ``statements`` in a chunk's first ``end`` bytes, or return null if ``end`` is not a statement boundary."""

    def accumulate(acc: Column, statement: Column) -> Column:
        updated = struct(
            (acc.bytes + octet_length(statement)).alias("bytes"),
            (acc.number + 1).alias("number"),
        )
        return when(acc.bytes < end, updated).otherwise(acc)

    initial = struct(lit(0).alias("bytes"), lit(0).alias("number"))
    return aggregate(
        "statements",
        initial,
        accumulate,
        lambda acc: when(acc.bytes == end, acc.number),
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``expr``, evaluating ``expr`` lazily and only once however often it is referenced."""
    return transform(array(expr), func)[0]


def _end_state(rest: Column) -> Column:
    state = regexp_extract(rest, rf"""(?s)\A;?+{_BODY}({COPY_HEADER}|['"`$]|/\*|)""", 1)
    return struct(
        state.alias("mark"),
        (rest != ";").alias("goes_on"),
        rest.startswith(";").alias("ends"),
    )


def _resolve_chunk_states(transitions: DataFrame, max_chars: int) -> DataFrame:
    """Resolve each chunk's start and end lexer states, and the chunk where its continued statement began (``begun``).

    A statement that is not properly terminated is truncated at the end of its first chunk, which is flagged ``given_up``.
    """

    def resolve_file(file_chunks: pa.Table) -> pa.Table:
        chunks = sorted(file_chunks.to_pylist(), key=lambda row: row["chunk"])
        rows = []
        end_offsets = list(itertools.accumulate(chunk["size"] for chunk in chunks))
        state, start_index = "", 0
        while (index := len(rows)) < len(chunks):
            chunk, in_copy_block = chunks[index], len(state) > 2
            transition = chunk["outcomes"][
                _LEXER_STATES.index(
                    _GENERIC_COPY_HEADER if in_copy_block else state.strip()
                )
            ]
            rows.append(
                {
                    **chunk,
                    "open_before": state,
                    "begun": chunks[start_index]["chunk"],
                    "given_up": False,
                }
            )
            is_stray_quote = state == "'" and chunk["closes_badly"]
            is_invalid = is_stray_quote or (
                state != ""
                and not in_copy_block
                and end_offsets[index] - end_offsets[start_index] > max_chars
            )
            if not is_invalid and (transition["ends"] or not state):
                start_index = index
            if transition["ends"] or not in_copy_block:
                state = {"$": "$$", "": _IN_STATEMENT * transition["goes_on"]}.get(
                    transition["mark"], transition["mark"]
                )
            is_unclosed = index == len(chunks) - 1 and state.strip() != ""
            rows[index] |= {"open_after": state, "given_up": is_unclosed}
            if is_invalid or (is_unclosed and len(state) <= 2):
                rows = [
                    *rows[:start_index],
                    rows[start_index] | {"open_after": "", "given_up": True},
                ]
                state = ""
        return pa.Table.from_pylist(rows).select(
            ["file", "chunk", "open_before", "open_after", "begun", "given_up"]
        )

    state_schema = (
        "open_before string, open_after string, begun array<bigint>, given_up boolean"
    )
    return transitions.groupBy("file").applyInArrow(
        resolve_file, f"file string, chunk array<bigint>, {state_schema}"
    )


def _is_in_statement(mark: Column) -> Column:
    """Check whether lexer state ``mark`` is inside a statement. States over two characters long are COPY headers."""
    return length(mark).between(1, 2)


def _pieces(chunks: DataFrame) -> DataFrame:
    """Explode chunks into statements. The first and last may be fragments, which share their statement's ``place``."""
    start_state = col("open_before")
    end_state = col("open_after")

    def split_statements(text: Column) -> Column:
        open_quote_split, final_split = (
            regexp_extract_all(text, lit(rf"(?s)\G(?:{pattern}|.+)"), 0)
            for pattern in (_STATEMENT, _FINAL_STATEMENT)
        )
        return when(end_state == "'", open_quote_split).otherwise(final_split)

    def try_resync(first_statement: Column) -> Column:
        replaced_count = _evaluate_once(
            octet_length(first_statement) - octet_length(start_state),
            _count_statements_before,
        )
        return concat(
            array(first_statement),
            F.slice("statements", replaced_count + 1, size("statements")),
        )

    prefixed_text = concat(start_state, array_join("statements", ""), "tail")
    resynced = _evaluate_once(
        regexp_extract(prefixed_text, rf"(?s)\A{_STATEMENT}", 0), try_resync
    )
    statements = when(start_state == "", col("statements")).otherwise(resynced)
    # The semicolon is a placeholder for the preceding statement, so the tail is not matched as the start of a line.
    tail_pieces = F.filter(
        split_statements(concat(lit(";"), "tail")), lambda _, index: index > 0
    )
    reused_split = when(size("statements") > 0, concat(statements, tail_pieces))
    split_chunks = compute_once(
        chunks, "pieces", coalesce(reused_split, split_statements(prefixed_text))
    )
    pieces = split_chunks.withColumn("last", size("pieces") - 1).select(
        "*", posexplode("pieces")
    )
    is_last = col("pos") == col("last")
    spans_previous = (col("pos") == 0) & (start_state != "")
    spans_next = is_last & (end_state != "")
    first_chunk = when(spans_previous, col("begun")).otherwise(col("chunk"))
    return pieces.select(
        "file",
        "chunk",
        array_append(
            first_chunk,
            when(spans_previous | spans_next, SPANNING_POSITION).otherwise(col("pos")),
        ).alias("place"),
        substr(
            "col",
            when(
                spans_previous & _is_in_statement(start_state), length(start_state) + 1
            ).otherwise(1),
        ).alias("text"),
        (
            (spans_previous & _is_in_statement(start_state))
            | (spans_next & _is_in_statement(end_state))
        ).alias("is_part"),
        (
            is_last & col("given_up") & ~col("col").rlike(rf"(?s)\A{_FINAL_STATEMENT}")
        ).alias("is_cut"),
    )
