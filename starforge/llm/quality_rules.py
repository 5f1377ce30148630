"""Line-first quality rules, built from Spark SQL functions only.

Every line is judged on its own: too many marks for its length (decorated words, shouting),
navigation (a row of short items between separators) or a boilerplate phrase. Failing lines are
removed, and a document that loses too much of its text this way is rejected as a whole, as is
one with too few words or with mostly repeated word sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LOST_PERCENT = 30
# A line fails with at least so many marks, if they are more than this many for 100 characters.
MIN_MARKS = 3
MAX_MARK_PERCENT = 5
NAVIGATION_SEPARATORS = 3
# Boilerplate phrases count where they make up most of a line of up to this length: others are prose that mentions them.
BOILERPLATE_CHARS = 200

WHITE = r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
MARKS = r"[#*$%&|<>]|!!"
# Marks of headings, list items and quotes at the start of a line, also nested ones.
LEADING_MARKS = r"^(?:[\x20\t]*(?:#{1,6}|[*>])(?=[\x20\t]))+"
SEPARATORS = r" [|>»›•·] "
# Phrases with the words that usually go with them.
BOILERPLATE = (r"(?i)\b(?:accept (?:all )?cookies|cookie policy|privacy policy|terms of (?:use|service)"
               r"|(?:copyright\b[^.!?]{0,80}[.,]? *)?all rights reserved|(?:please )?enable javascript(?: (?:and cookies )?(?:to|in)\b[^.!?]{0,60})?"
               r"|(?:please )?subscribe to our newsletter(?: (?:to|for)\b[^.!?]{0,60})?|(?:please )?(?:sign|log) in to\b[^.!?]{0,40}"
               r"|click here(?: (?:to|for)\b[^.!?]{0,60})?|share this(?: (?:post|page|article|story))?|read more)\b")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for a row and use it many times in ``body``, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words that lie in a sequence of three found at least twice, the first time included.

    Each window becomes one number: hash bits above its position. Sorting brings equal windows
    side by side, where their words are compared.
    """
    shift = F.ceil(F.log2(F.size(words) + F.lit(2))).cast("int")

    def covered(bits: Column) -> Column:
        keys = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.call_function(
            "shiftleft", F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), bits).bitwiseOR(i.cast("long")))

        def place(key: Column) -> Column:
            return key.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1).cast("int")

        def same(a: Column, b: Column) -> Column:
            equal = F.call_function("shiftright", a, bits) == F.call_function("shiftright", b, bits)
            for k in range(3):
                equal = equal & (F.get(words, place(a) + k) == F.get(words, place(b) + k))
            return F.coalesce(equal, F.lit(False))

        found = let(F.sort_array(keys), lambda keys: F.filter(
            keys, lambda key, i: same(key, F.get(keys, i - 1)) | same(key, F.get(keys, i + 1))))
        return let(F.sort_array(F.transform(found, place)), lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    return let(shift, covered)


def text_counts(text: Column) -> dict[str, Column]:
    """Counts over a whole text: words, their characters, symbols, repeated lines and words.

    Null and empty texts count 0 throughout.
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE + "+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return {
        "words": let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeat_words(w).alias("repeated"))),
        "word_chars": (F.char_length(text) - F.regexp_count(text, F.lit(WHITE))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def line_passes(line: Column) -> Column:
    """False for lines of marks, navigation or boilerplate; blank lines pass."""
    chars = F.char_length(line)
    marks = F.regexp_count(F.regexp_replace(line, LEADING_MARKS, ""), F.lit(MARKS))
    other = F.char_length(F.btrim(F.regexp_replace(line, BOILERPLATE, ""), F.lit(SPACES)))
    return (((marks < MIN_MARKS) | (marks * 100 <= chars * MAX_MARK_PERCENT))
            & (F.regexp_count(line, F.lit(SEPARATORS)) < NAVIGATION_SEPARATORS)
            & ~((chars <= BOILERPLATE_CHARS) & line.rlike(BOILERPLATE) & (other * 2 < F.char_length(F.btrim(line, F.lit(SPACES))))))


def judge(docs: DataFrame) -> DataFrame:
    """Add the struct ``quality_rules`` to documents with a ``text``: counts, ``base_failed``,
    ``clean_text`` (the lines that pass, joined) and ``kept``.

    A null or empty text has no words and fails. Other columns pass through; one named
    ``quality_rules`` is replaced. Repeated rows are judged alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    clean = F.array_join(F.filter(F.split(text, "\n"), line_passes), "\n")
    counts = F.struct(*(value.alias(name) for name, value in text_counts(F.col("text")).items()), clean.alias("clean_text"))
    # Exploded from an array of one: Spark would else work out the counts anew wherever they are used.
    counted = docs.drop("quality_rules").select("*", F.explode(F.array(counts)).alias("quality_rules"))
    q = F.col("quality_rules")
    failed = (q.words.n < MIN_WORDS) | (q.words.repeated * 100 > q.words.n * MAX_REPEAT_PERCENT)
    lost = F.char_length(text) - F.char_length(q.clean_text)
    return counted.withColumn("quality_rules", F.struct(
        q.words.n.alias("n_words"), q.word_chars.alias("word_chars"), q.n_symbols.alias("n_symbols"),
        q.n_dup_lines.alias("n_dup_lines"), q.words.repeated.alias("n_repeat_words"), failed.alias("base_failed"),
        (~failed & (lost * 100 <= F.char_length(text) * MAX_LOST_PERCENT)).alias("kept"),
        q.clean_text.alias("clean_text")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their failing lines removed; columns stay as they were."""
    text = F.col("quality_rules.clean_text")
    replaced = {"text": text} | ({"n_chars": F.char_length(text).cast(docs.schema["n_chars"].dataType)}
                                 if "n_chars" in docs.columns else {})
    return judge(docs).where("quality_rules.kept").withColumns(replaced).select(*docs.columns)
