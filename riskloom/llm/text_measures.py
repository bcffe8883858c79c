"""What the quality rules measure in a text. Every measure is worked out within its row, by SQL functions alone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm.corpus import WORD_PATTERN, bind_once

SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
WINDOW_WORDS = 8
# Equal windows agree at these places too, and others seldom do, so hashing the rest would rule out little more.
HASHED_OFFSETS = (0, 2, 5, 7)


def _count_matching_chars(text: Column, character: str) -> Column:
    return length(array_join(regexp_extract_all(text, lit(f"{character}+"), 0), ""))


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _repeated_window_starts(windows: Column) -> Column:
    """The ascending starts of those ``windows``, sorted by their words, that equal a neighbour."""

    def has_twin(window: Column, place: Column) -> Column:
        return window["words"].isin(
            get(windows, place - 1)["words"], get(windows, place + 1)["words"]
        )

    return sort_array(F.filter(windows, has_twin)["start"])


def _count_covered_words(starts: Column) -> Column:
    gains = transform(
        starts,
        lambda start, place: least(start - get(starts, place - 1), lit(WINDOW_WORDS)),
    )
    return aggregate(gains, lit(0), lambda total, gain: total + gain)


def _count_repeated_words(words: Column) -> Column:
    """Distinct hashes prove that most texts repeat no window. In the others, the windows themselves are compared."""
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)

    def window(start: Column) -> Column:
        joined = concat_ws(
            " ", *(words[start + place] for place in range(WINDOW_WORDS))
        )
        return struct(joined.alias("words"), start.alias("start"))

    hashes = transform(
        starts,
        lambda start: xxhash64(*(words[start + place] for place in HASHED_OFFSETS)),
    )
    exact = bind_once(
        bind_once(sort_array(transform(starts, window)), _repeated_window_starts),
        _count_covered_words,
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(bind_once(hashes, _count_duplicates) == 0, 0)
        .otherwise(exact)
    )


def compute_text_metrics(text: Column) -> Column:
    """A generator of one row of counts for a text that is not null.

    - n_words, word_chars: runs of anything but ASCII white space, and the code points in them.
    - n_symbols, n_capitals: characters of ``SYMBOL``, and upper-case letters.
    - n_lines, n_dup_lines: lines with a word, and those of them that equal an earlier line.
    - n_repeat_words: words in any window of ``WINDOW_WORDS`` that occurs twice or more, its first occurrence included.
    - n_echo_words: words that equal the word before.

    Being a generator, it is evaluated once: a filter on a count cannot be pushed beneath it, which would copy it.
    """

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": _count_matching_chars(text, SYMBOL_PATTERN),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": _count_matching_chars(text, UPPERCASE_PATTERN),
            "n_echo_words": size(
                F.filter(words, lambda word, place: word == get(words, place - 1))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return inline(zip_with(array(all_words), array(worded_lines), counts))
