"""Personal data in texts: fixed shapes first, then what stands where they do.

E-mail addresses, IP addresses, card and phone numbers are found by their
shape.  These seeds show the *patterns*, pairs of words, that lead to
personal data ("call me 555 ..."); a pattern whose place is mostly taken by
trusted identifiers is trusted itself, and other identifiers found there are
personal data too.  They in turn support further patterns, until no pattern
is added.

Everything is built from DataFrame functions; no text goes through Python.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import work_dir

KINDS = ("email", "ip", "card", "phone")

# The shapes [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+,
# [0-9]+(\.[0-9]+){3}, [0-9]([ -]?[0-9])+ and \+[0-9][ ().0-9-]+[0-9].
# Possessive repeats and the looks behind change no match; they keep long runs
# of digits or letters from being tried again from each of their characters.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"

# Everything from the last match to the end of the next identifier: a number
# written in groups, "(555) 123-4567", or else a word with a digit or an at
# sign.  A bracket opens a number or follows its country code.
DIGITS = r"[0-9]++(?:[()-]++[0-9]++)*+\)?+"
NEXT_DIGITS = rf"\x20(?:(?<=\+[0-9]{{1,3}}\x20)\()?+{DIGITS}(?=[^\s\w@]*+(?:\s|\z))"
UP_TO_IDENTIFIER = rf"\G[^0-9@]*+(?:(?<=(?:\A|\s)[(+]{{0,2}}){DIGITS}(?:{NEXT_DIGITS})++|[0-9@])\S*+"
IDENTIFIER = r"(?s)\A(?:[^0-9@]*\s)?(.*)\z"
PUNCTUATION = string.punctuation
LEAST_IDENTIFIER = 5
CONTEXT_CHARS = 80
FILTER_WORDS = 1 << 12, 1 << 17  # least and most 64-bit words of the word-pair filter


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right is doubled, its digits added up."""
    reverse = F.reverse(digits)
    doubled = F.translate(reverse, "0123456789", "0246813579")
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda total, i: total
        + F.when(i % 2 == 1, F.substr(reverse, i, F.lit(1))).otherwise(F.substr(doubled, i, F.lit(1))).cast("int"),
    )
    return total % 10 == 0


def _is_card(value: Column) -> Column:
    digits = F.translate(value, " -", "")
    return F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False)


def _context(before: Column) -> Column:
    """The two words right before, lower-cased and with digits as 0; empty
    where there are none."""
    words = F.regexp_extract(_tail(before), r"(?:^|\s)(\S+\s+\S+)\s+\z", 1)
    return F.regexp_replace(_folded(words), r"\s+", " ")


def _folded(text: Column) -> Column:
    return F.translate(F.lower(text), "123456789", "000000000")


def _matches(text: Column, shape: str, valid: Callable[[Column], Column]) -> Column:
    """Each match with the text since the match before it, its value, and
    whether it is valid."""
    between, found = F.split(text, shape, -1), F.regexp_extract_all(text, F.lit(shape), F.lit(0))
    return F.zip_with(
        F.slice(between, F.lit(1), F.size(found)),
        found,
        lambda before, value: F.struct(before.alias("before"), value.alias("value"), valid(value).alias("valid")),
    )


def _tail(text: Column) -> Column:
    return F.right(text, F.lit(CONTEXT_CHARS))


def _identifiers(text: Column) -> Column:
    """Words with a digit or an at sign and numbers in groups, without
    punctuation at their end.  ``total`` characters lead from the identifier
    before to the end of this one, ``back`` from there to its start."""
    found = F.transform(
        F.regexp_extract_all(text, F.lit(UP_TO_IDENTIFIER), F.lit(0)),
        lambda found: F.struct(
            found.alias("found"), F.regexp_extract(found, IDENTIFIER, 1).alias("word"), _tail(found).alias("tail")
        ),
    )

    def described(all_found: Column) -> Column:
        # each match ends with a whole word, so two of them hold two words
        tail = lambda i: F.coalesce(F.get(all_found, i)["tail"], F.lit(""))
        return F.transform(
            all_found,
            lambda m, i: F.struct(
                F.length(m["found"]).alias("total"),
                F.length(m["word"]).alias("back"),
                F.rtrim(m["word"], F.lit(PUNCTUATION)).alias("value"),
                _context(
                    F.concat(tail(i - 2), tail(i - 1), F.left(m["found"], F.length(m["found"]) - F.length(m["word"])))
                ).alias("context"),
            ),
        )

    # an array of one, so that the matches are looked for once
    return F.transform(F.array(found), described)[0]


def _spans(kind: str, matches: Column) -> Column:
    """The valid matches with their places in the text, in characters."""
    none = F.expr("cast(array() as array<struct<start:int,end:int,kind:string,value:string,context:string>>)")

    def add(so_far: Column, m: Column) -> Column:
        start = so_far["at"] + F.length(m["before"])
        end = start + F.length(m["value"])
        span = F.struct(
            start.alias("start"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            m["value"].alias("value"),
            _context(F.concat(so_far["tail"], m["before"])).alias("context"),
        )
        return F.struct(
            end.alias("at"),
            _tail(F.concat(so_far["tail"], _tail(m["before"]), _tail(m["value"]))).alias("tail"),
            F.when(m["valid"], F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"]).alias("spans"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), none.alias("spans"))
    return F.aggregate(matches, start, add, lambda so_far: so_far["spans"])


def shaped_spans(text: Column) -> Column:
    """All e-mail addresses, IP addresses, card and phone numbers of a text."""
    always = lambda value: F.lit(True)
    is_ip = lambda value: value.rlike(rf"\A{BYTE}(?:\.{BYTE}){{3}}\z")
    is_phone = lambda value: F.length(F.translate(value, "+ ().-", "")).between(9, 15)
    none = F.lit("")
    return F.concat(
        _spans("email", _matches(F.when(text.contains("@"), text).otherwise(none), EMAIL, always)),
        _spans("ip", _matches(text, IP, is_ip)),
        _spans("card", _matches(text, CARD, _is_card)),
        _spans("phone", _matches(F.when(text.contains("+"), text).otherwise(none), PHONE, is_phone)),
    )


def _word_pairs(text: Column) -> Column:
    """Every two neighbouring words that a third one follows."""
    words = F.array_remove(F.split(_folded(text), r"\s+"), "")
    pairs = F.greatest(F.size(words) - 2, F.lit(0))
    return F.zip_with(
        F.slice(words, F.lit(1), pairs), F.slice(words, F.lit(2), pairs), lambda a, b: F.concat_ws(" ", a, b)
    )


def maybe_in(known: DataFrame, value: Column) -> Column:
    """True for every ``context`` of ``known`` and for few other values: a test
    of hashed bits, eight or more for each of them up to a million.  Beyond that
    more other values pass, which the join that follows drops."""
    least, most = FILTER_WORDS
    size = min(max(least, 1 << (known.count() // 8).bit_length()), most)
    bit_of = lambda text: F.pmod(F.xxhash64(text), F.lit(size * 64))
    in_word = F.call_function("shiftleft", F.lit(1).cast("long"), (bit_of(F.col("context")) % 64).cast("int"))
    words = [0] * size
    for word, bits in (
        known.groupBy(F.floor(bit_of(F.col("context")) / 64)).agg(F.bit_or(in_word)).collect()  # one row per word
    ):
        words[word] = bits
    listed = F.split(F.lit(",".join(map(str, words))), ",").cast("array<long>")
    word = F.element_at(listed, F.floor(bit_of(value) / 64).cast("int") + 1)
    return F.getbit(word, (bit_of(value) % 64).cast("int")) == 1


def trusted_patterns(mentions: DataFrame, texts: DataFrame, least_share: float, least_values: int) -> DataFrame:
    """``context, kind`` of the patterns that lead to personal data.

    ``mentions``: context, value and, for seeds, kind.  In the graph of
    patterns and the values found behind them, a pattern's score for a kind is
    the trust in its values of that kind, weighted by how often they stand
    there, over all places where its words occur in ``texts``.  Values take
    the best score of their patterns.  Scores are worked out anew until no
    pattern reaches ``least_share`` that had not before.
    """
    spark = mentions.sparkSession
    folder = work_dir(spark, "patterns")
    edges = mentions.where("context != ''").groupBy("context", "value", "kind").agg(F.count(F.lit(1)).alias("n"))
    edges.write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    supported = edges.groupBy("context").agg(F.count_distinct("value").alias("values")).where(
        F.col("values") >= least_values
    )
    supported.select("context").write.parquet(f"{folder}/supported")
    supported = spark.read.parquet(f"{folder}/supported")
    # counted before the join, so that a common pair is one row per task
    places = (
        texts.select(F.explode(_word_pairs(F.col("text"))).alias("context"))
        .where(maybe_in(supported, F.col("context")))
        .groupBy("context")
        .agg(F.count(F.lit(1)).alias("places"))
    )
    edges.join(places, "context").write.parquet(f"{folder}/graph")
    graph = spark.read.parquet(f"{folder}/graph")
    trust = graph.where("kind is not null").select("value", "kind", F.lit(1.0).alias("trust")).distinct()
    # a seed is an identifier too, at the same places
    links = graph.groupBy("context", "value", "places").agg(F.max("n").alias("n"))
    known = 0
    while True:
        patterns = (
            links.join(trust, "value")
            .groupBy("context", "kind")
            .agg(
                (F.sum(F.col("n") * F.col("trust")) / F.greatest(F.first("places"), F.sum("n"))).alias("score"),
                F.count(F.lit(1)).alias("values"),
            )
            .where((F.col("score") >= least_share) & (F.col("values") >= least_values))
            .checkpoint()
        )
        found = patterns.count()
        if found == known:
            return patterns.groupBy("context").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
        known = found
        trust = (
            links.join(patterns.select("context", "kind", "score"), "context")
            .select("value", "kind", F.col("score").alias("trust"))
            .union(trust)
            .groupBy("value", "kind")
            .agg(F.max("trust").alias("trust"))
        )


def personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_share: float = 0.5,
    least_values: int = 3,
) -> DataFrame:
    """Every row with its personal data.

    Returns one row per input row: the id column, ``shaped`` and
    ``discovered``, arrays of ``start``, ``end`` and ``kind`` with places in
    characters from 0, the end not included.  Shaped spans may overlap those
    of another kind; discovered ones overlap none of them.  A discovered span
    is a word with a digit or an at sign or a number written in groups, of at
    least five characters without blanks, right behind two words that lead to personal data in at least ``least_share`` of
    their places, with ``least_values`` different values.

    NULL and empty texts hold nothing; repeated rows and rows without an id
    are answered like any other.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    long_enough = F.length(F.translate("m.value", " ", "")) >= LEAST_IDENTIFIER
    path = f"{work_dir(spark, 'personal')}/found"
    texts.select(
        F.monotonically_increasing_id().alias("row"),
        "id",
        shaped_spans(F.col("text")).alias("shaped"),
        _identifiers(F.col("text")).alias("identifiers"),
    ).write.parquet(path)
    found = spark.read.parquet(path)
    seeds = found.select(F.explode("shaped").alias("m")).select("m.context", "m.value", "m.kind")
    words = found.select("row", F.posexplode("identifiers").alias("place", "m"))
    others = words.where(long_enough).select("m.context", "m.value", F.lit(None).cast("string").alias("kind"))
    patterns = trusted_patterns(seeds.union(others), texts, least_share, least_values)
    hit_rows = words.join(patterns, F.col("m.context") == patterns["context"], "left_semi").select("row").distinct()
    word_end = F.sum("m.total").over(Window.partitionBy("row").orderBy("place"))
    discovered = (
        words.join(hit_rows, "row", "left_semi")
        .withColumn("start", (word_end - F.col("m.back")).cast("int"))
        .where(long_enough)
        .select("row", "start", (F.col("start") + F.length("m.value")).alias("end"), "m.context")
        .join(patterns, "context")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "end", "kind")).alias("discovered"))
    )
    apart = lambda new: ~F.exists("shaped", lambda old: (old["start"] < new["end"]) & (new["start"] < old["end"]))
    return found.join(discovered, "row", "left").select(
        F.col("id").alias(id_col),
        F.transform("shaped", lambda s: F.struct(s["start"], s["end"], s["kind"])).alias("shaped"),
        F.coalesce(F.filter("discovered", apart), F.expr("cast(array() as array<struct<start:int,end:int,kind:string>>)"))
        .alias("discovered"),
    )


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, by start and then kind, with commas."""
    order = F.transform(
        spans,
        lambda s: F.struct(
            s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), s["end"], s["kind"].alias("kind")
        ),
    )
    return F.array_join(
        F.transform(
            F.array_sort(order), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        ),
        ",",
    )
