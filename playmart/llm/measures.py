"""Text metrics implemented as SQL expressions, with no Python UDFs or shuffles.

Words are delimited by ASCII whitespace. Lines are delimited by line feeds, and blank lines are ignored.
Characters are counted as code points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.llm.frames import with_columns_evaluated_once

# The most common function words in English, French, German and Spanish.
STOP_WORDS = """
    the of and to a in is that for it with as was on be by this are from at have not
    le la les de des du et un une en est que qui dans pour pas sur au avec
    der die das und den ist von zu mit nicht ein eine dem im auf für sich
    el los las y del por con una para se no al su
""".split()

MEASURES = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    # Number of words covered by the trigrams starting at `repeats`, counting overlaps once.
    "n_repeat_words": """aggregate(
        repeats,
        struct(0 AS covered, 0 AS reach),
        (seen, start) -> struct(seen.covered + start + 3 - greatest(seen.reach, start) AS covered, start + 3 AS reach),
        seen -> seen.covered)""",
    "n_lines": "size(lines)",
    "n_stop_words": f"size(filter(words, word -> word IN {tuple(STOP_WORDS)}))",
    "n_non_letters": r"regexp_count(text, r'[^\p{L}\s\p{M}]')",
    "n_capitals": r"regexp_count(text, r'\p{Lu}')",
    "n_exclamations": "octet_length(text) - octet_length(replace(text, '!'))",
    "n_lost_chars": "(octet_length(text) - octet_length(replace(text, '�'))) div 3",
    "n_bullet_lines": "size(filter(lines, line -> left(ltrim(line), 2) IN ('- ', '* ', '• ')))",
    "n_ellipsis_lines": "size(filter(lines, line -> endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))",
}


def with_measures(docs: DataFrame) -> DataFrame:
    """Add each of :data:`MEASURES` as a long column. ``text`` must not be null."""
    df = _with_repeated_trigrams(
        with_columns_evaluated_once(docs, words=r"regexp_extract_all(text, r'\S+', 0)")
    )
    df = with_columns_evaluated_once(
        df, lines=r"filter(split(text, chr(10)), line -> line RLIKE r'\S')"
    )
    df = with_columns_evaluated_once(
        df, **{name: f"bigint({measure_sql})" for name, measure_sql in MEASURES.items()}
    )
    return df.select(*docs.columns, *MEASURES)


def _with_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted start offsets of trigrams that occur more than once in ``words``.

    Integers sort much faster than strings, so trigrams are first sorted as longs with the hash in the high bits and
    the offset in the low bits. Only trigrams that share a hash are then sorted and compared as strings.
    """
    sort_key_sql = "shiftleft(xxhash64(word, get(words, start + 1), get(words, start + 2)), 32) | start"
    df = with_columns_evaluated_once(
        with_columns_evaluated_once(
            df, unsorted=f"transform(words, (word, start) -> {sort_key_sql})"
        ),
        keys="sort_array(unsorted)",
    )
    shares_hash_sql = "shiftright(key ^ get(keys, i - 1), 32) = 0 OR shiftright(key ^ get(keys, i + 1), 32) = 0"
    candidates_sql = f"transform(filter(keys, (key, i) -> {shares_hash_sql}), key -> int(key & {2**32 - 1}))"
    trigram_sql = (
        "concat_ws(' ', words[start], get(words, start + 1), get(words, start + 2))"
    )
    df = with_columns_evaluated_once(
        df,
        windows=f"sort_array(transform({candidates_sql}, start -> struct({trigram_sql} AS phrase, start AS start)))",
    )
    is_repeated_sql = (
        "this.phrase IN (get(windows, i - 1).phrase, get(windows, i + 1).phrase)"
    )
    return with_columns_evaluated_once(
        df, repeats=f"sort_array(filter(windows, (this, i) -> {is_repeated_sql}).start)"
    )
