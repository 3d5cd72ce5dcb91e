"""Parse and format CoNLL text: one ``token<TAB>label`` per line, with blank lines between sentences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.frames import assign, project
from riskloom.functions.sql import ident, literal, evaluate_once
from riskloom.functions.text import strip
from riskloom.operators.partitioning import spread
from riskloom.sources.files import (
    UNREADABLE_FILE_REASON,
    Parsed,
    body_text_expr,
    file_columns,
)

TOKEN_COLUMNS = ("tokens", "token_labels")

_TAB = literal("\t")
_NEWLINE = literal("\n")
_BLANK_LINES = literal("\n\n+")


def read_conll(files_df: DataFrame, columns: Sequence[str] = TOKEN_COLUMNS) -> Parsed:
    """Parse CoNLL files into one row per sentence, with the token and label arrays in ``columns``.

    A file with any malformed line is rejected entirely.
    """
    file_keys = file_columns(files_df)
    lines_expr = f"transform(split({body_text_expr(files_df)}, {_NEWLINE}), line -> {strip('line')})"
    first_malformed_line = f"array_position(transform(lines, line -> line != '' AND size(split(line, {_TAB})) != 2), true)"
    validated_df = project(
        project(
            spread(files_df, file_keys), file_keys, {"lines": evaluate_once(lines_expr)}
        ),
        file_keys,
        {
            "bad_line": evaluate_once(first_malformed_line),
            "text": f"btrim(array_join(lines, {_NEWLINE}), {_NEWLINE})",
        },
    )
    reason_expr = (
        f"CASE WHEN text IS NULL THEN {literal(UNREADABLE_FILE_REASON)} "
        "WHEN bad_line > 0 THEN concat('line ', bad_line, ' is not a token and a label') END"
    )
    sentences_df = validated_df.filter("NOT text <=> ''").selectExpr(
        *map(ident, file_keys),
        f"{reason_expr} AS reason",
        f"if(bad_line = 0, split(text, {_BLANK_LINES}), NULL) AS sentences",
    )
    exploded_df = sentences_df.selectExpr(
        *map(ident, file_keys),
        "reason",
        "posexplode_outer(sentences) AS (place, sentence)",
    )

    def extract_field(index: int) -> str:
        return f"transform(split(sentence, {_NEWLINE}), line -> substring_index(line, {_TAB}, {index}))"

    output_exprs = {"sentence_no": "place + 1"} | dict(
        zip(columns, (extract_field(1), extract_field(-1)), strict=True)
    )
    return Parsed(
        project(exploded_df, [*file_keys, "reason"], output_exprs),
        [*file_keys, *output_exprs],
        file_keys,
    )


def add_conll_blocks(
    sentences_df: DataFrame, columns: Sequence[str] = TOKEN_COLUMNS
) -> DataFrame:
    """Add each sentence's CoNLL text (``block``) and ``line_count``, dropping rows with a null token array.

    Output is truncated to the shorter array. Missing labels and null elements become empty strings.
    """
    tokens_expr, *label_columns = (
        ident(name)
        for index, name in enumerate(columns)
        if not index or name in sentences_df.columns
    )
    labels_expr = label_columns[0] if label_columns else "cast(NULL AS array<string>)"
    line_count_expr = f"if({labels_expr} IS NULL, size({tokens_expr}), least(size({tokens_expr}), size({labels_expr})))"
    with_counts_df = assign(
        sentences_df.filter(f"{tokens_expr} IS NOT NULL"),
        {"line_count": line_count_expr},
    )
    line_expr = f"concat(coalesce(token, ''), {_TAB}, coalesce(get({labels_expr}, at), ''), {_NEWLINE})"
    lines_expr = (
        f"transform(slice({tokens_expr}, 1, line_count), (token, at) -> {line_expr})"
    )
    return assign(
        with_counts_df, {"block": f"concat(array_join({lines_expr}, ''), {_NEWLINE})"}
    )
