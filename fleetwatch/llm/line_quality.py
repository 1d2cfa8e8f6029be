"""Line-first quality rules for texts, in DataFrame functions alone.

Lines are judged before documents. A line goes if it is mostly symbols or stacked
punctuation, if it is a row of menu entries or stands in a column of them, or if it is a stock phrase of web pages. The
document is rejected when the lines that went held too much of its text, or when the text
is too short or keeps repeating itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "\\x09-\\x0D\\x20"  # ASCII white space, inside a character class
SYMBOLS = "#*$%&|<>"
# Phrases of short lines that are part of a web page and not of its text
BOILERPLATE = (
    "accept all cookies", "all rights reserved", "cookie policy", "click here", "enable javascript",
    "lorem ipsum", "privacy policy", "read more", "share this", "sign up", "subscribe to", "terms of use",
)
WINDOW = 5
# Signs with a meaning: marks of headings, lists and quotes, emphasis, and amounts such as $5 and 7 %
MARKUP = (
    r"^\s*(?:(?:#{1,6}|[*>])\s+)+(?=.*[\p{L}\p{N}])|(?<![*\w])(\*{1,3})(?=[^\s*])([^*]*[^\s*])\1(?!\*)"
    r"|\$(?=\d)|(?<=\d)\s?%(?!%)")
TABLE_ROW = r"^\s*\|.*\|\s*$"
TABLE_RULE = r"^\s*\|?\s*:?-+:?\s*(?:\|\s*:?-+:?\s*)+\|?\s*$"  # the line below the head of a table
# Five lines or more in a row with up to three words each, no list mark before them and no punctuation at their end
MENU_COLUMN = (
    r"(?:\n[ \t]*+\p{L}\S{0,19}(?: \S{1,20}){0,2}(?<![.!?,;:…。！？，；：、\"”»|])[ \t\r]*+(?=\n|\z)){5,}+")
UNSPACED = r"[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"  # all but scripts without spaces


def words_of(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.array_remove(F.split(text, f"[{SPACES}]+"), "")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of the text are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def stacked(text: Column) -> Column:
    """How many exclamation and question marks follow another of their kind."""
    return F.length(text) * 2 - sum(F.length(F.replace(text, F.lit(mark * 2), F.lit(mark))) for mark in "!?")


def suspicious(text: Column, n_symbols: Column) -> Column:
    """False for texts in which no line can fail, so that only the others are judged line by line."""
    signs = [F.concat(F.lit("\n"), text).rlike(MENU_COLUMN), text.contains("!!"), text.contains("??"), *(F.lower(text).contains(phrase) for phrase in BOILERPLATE)]
    return reduce(Column.__or__, signs, n_symbols > 0)


def without_menu_columns(text: Column) -> Column:
    """The text without menus that have one entry a line."""
    return F.substring(F.regexp_replace(F.concat(F.lit("\n"), text), MENU_COLUMN, ""), 2, 2**31 - 1)


def table_widths(lines: Column) -> Column:
    """How many bars the rows of each Markdown table among the lines have."""
    return F.transform(F.filter(lines, lambda line: line.rlike(TABLE_RULE)), lambda line: count_of(line, "|"))


def line_fails(line: Column, tables: Column) -> Column:
    """True for lines of symbols, of menu entries or of stock phrases; ``tables`` has the widths of the text's tables.

    Signs are held against words and characters, as some languages have no spaces.
    """
    words, size = count_of(F.trim(line), " ") + 1, F.length(F.trim(line))
    marks, signs = stacked(line), lambda text: count_of(text, "#*$%&<>")
    many = lambda n: (2 * (n + marks) > words) & (10 * n + 20 * marks > size) & ((marks > 0) | (n > 2) | (2 * n > size))
    noisy = many(signs(line)) & many(signs(F.regexp_replace(line, MARKUP, "$2")))
    bars = count_of(line, "|")
    menu = (bars > 0) & (5 * bars >= words) & (30 * bars >= size) & ~line.rlike(TABLE_ROW) & ~F.array_contains(tables, bars)
    stock = (words <= 20) & (size <= 200) & F.lower(line).rlike("|".join(BOILERPLATE))
    return noisy | menu | stock


def repeated_words(docs: DataFrame, words: str, out: str) -> DataFrame:
    """Adds ``out``: how many words of the array ``words`` lie in a run of five words that the array holds twice or more."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    run_at = F.transform("_hashes", lambda word, i: F.xxhash64(word, *(F.get("_hashes", i + k) for k in range(1, WINDOW))))
    runs = F.slice(run_at, F.lit(1), F.greatest(F.size("_hashes") - WINDOW + 1, F.lit(0)))
    # only texts that repeat a run sort theirs, each with its place
    placed = F.sort_array(F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    repeats = F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed)
    same = lambda i, item: F.coalesce(F.get("_placed", i)["run"] == item["run"], F.lit(False))
    twice = F.filter("_placed", lambda item, i: same(i - 1, item) | same(i + 1, item))
    places = F.sort_array(F.transform(twice, lambda item: item["at"]))
    following = F.concat(F.slice("_places", 2, F.size("_places")), F.array(F.lit(2**31 - 1)))
    covered = F.zip_with("_places", following, lambda here, then: F.least(then - here, F.lit(WINDOW)).cast("long"))
    return (
        docs.withColumn("_hashes", hashes).withColumn("_runs", runs).withColumn("_placed", repeats)
        .withColumn("_places", places)
        .withColumn(out, F.when(F.col("_placed").isNull(), F.lit(0).cast("long")).otherwise(
            F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)))
        .drop("_hashes", "_runs", "_placed", "_places")
    )


def judge(docs: DataFrame, most_lost: float = 0.3, least_words: int = 10, most_repeated: int = 20, spaced: bool = True) -> DataFrame:
    """The verdict on every row of ``docs``: its columns in the struct ``row``, the measures, ``base_failed``, ``kept`` and ``cleaned``.

    ``cleaned`` is the text without its failing lines. ``base_failed`` is true below ``least_words``
    words or if over ``most_repeated`` percent of the words lie in repeated runs. Words are parted by white space; where a corpus
    has languages that write none, ``spaced=False`` lets two characters of their scripts count as a word. ``kept`` is false if
    ``base_failed``, or if failing lines held more than the share ``most_lost`` of the text's characters.
    A missing text counts as empty and is not kept. Repeated rows are judged each, missing ids change
    nothing, columns of ``docs`` cannot clash with the measures, and an empty table gives an empty result.
    """
    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumns({"words": words_of(F.col("text")), "lines": F.split("text", "\n")})
    rows = repeated_words(rows, "words", "n_repeat_words")
    rows = rows.withColumns({
        "filled": F.filter("lines", lambda line: line.rlike(f"[^{SPACES}]")),
        "n_symbols": count_of(F.col("text"), SYMBOLS).cast("long"),
    })
    tables = F.when(F.col("text").contains("|"), table_widths(F.col("lines"))).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn("tables", tables)
    good = F.filter(F.split(without_menu_columns(F.col("text")), "\n"), lambda line: ~line_fails(line, F.col("tables")))
    cleaned = F.when(suspicious(F.col("text"), F.col("n_symbols")), F.array_join(good, "\n")).otherwise(F.col("text"))
    n_words = F.size("words").cast("long")
    short = n_words < least_words
    if not spaced:
        short &= F.length(F.regexp_replace("text", UNSPACED, "")) < 2 * least_words
    rows = rows.withColumns({
        "n_words": n_words,
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_dup_lines": (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long"),
        "base_failed": short | (100 * F.col("n_repeat_words") > most_repeated * n_words),
        "cleaned": cleaned,
    })
    lost = F.length("text") - F.length("cleaned") > most_lost * F.length("text")
    # A filter on a plain column is rewritten in terms of the columns behind it, step by step, and grows
    # beyond measure here. A row number keeps it where it is.
    here = F.monotonically_increasing_id() >= 0
    return rows.withColumn("kept", ~F.col("base_failed") & ~lost & here).drop("text", "words", "lines", "filled", "tables")
