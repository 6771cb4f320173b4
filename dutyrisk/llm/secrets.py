"""Finding secrets in texts: known forms, and strings that look random.

Assignments, access keys and long hex numbers are found by their form. Other
long tokens are judged by a battery of randomness tests over the alphabet they
are written in: chi-squared uniformity, runs, and serial correlation. How
random a token must look is decided per length by false-discovery control:
all words of the texts, run together to that length, serve as decoys, and the
limit is set so that at most a given share of what passes is expected to be
ordinary text. So there are decoys for keys longer than any word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutyrisk.sources.sinks import Staging, checkpoint_root

NAME = r"(?i:password|passwd|secret|token|api_?key)"
#: What is assigned counts from six characters on; shorter matches still use up their text.
ASSIGN = NAME + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{16,}"

#: Alphabets a token may be written in, smallest first, each in the order of its character codes.
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = {
    "^[0-9a-f]+$": DIGITS + "abcdef",
    "^[2-7A-Z]+$": "234567" + UPPER,
    "^[0-9a-z]+$": DIGITS + LOWER,
    "^[0-9A-Za-z]+$": DIGITS + UPPER + LOWER,
    "": "+-/" + DIGITS + UPPER + "_" + LOWER,
}
#: Lengths at which a new class with a limit of its own begins.
LENGTHS = (20, 24, 32, 48)
#: Shortest length of every class.
SHORTEST = (16, *LENGTHS)
#: Steps of the battery's statistic in which tokens are counted, and the last step.
STEPS_PER_UNIT, LAST_STEP = 4, 400
#: Matches of a text that are placed at once.
BLOCK = 256
#: About how many words are run together at once.
WORDS_PER_BLOCK = 1000


def spans(text: Column, pattern: str) -> Column:
    """``start``, ``end`` (exclusive, in characters) and ``found`` of every match.

    Adding a match copies what was found before it, so matches are placed in
    blocks, and a text with very many of them is copied once per block.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, hit: F.struct(
        F.char_length(gap).alias("gap"), F.char_length(hit).alias("size"), hit.alias("found")))
    blocks = F.transform(F.array(steps), lambda every: F.transform(
        F.sequence(F.lit(1), F.size(every), F.lit(BLOCK)), lambda first: F.slice(every, first, F.lit(BLOCK))))[0]
    nothing = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def add(done: Column, step: Column) -> Column:
        start, end = done.at + step.gap, done.at + step.gap + step.size
        span = F.struct(start.alias("start"), end.alias("end"), step.found.alias("found"))
        return F.struct(end.alias("at"), F.concat(done.spans, F.array(span)).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        return F.aggregate(
            block, F.struct(done.at.alias("at"), nothing.alias("spans")), add,
            lambda placed: F.struct(placed.at.alias("at"), F.concat(done.spans, placed.spans).alias("spans")))

    placed = F.aggregate(
        blocks, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add_block, lambda done: done.spans)
    return F.when(F.size(found) > 0, placed).otherwise(nothing)


def _case(conditions: list[tuple[Column, Column]], otherwise: Column) -> Column:
    for condition, value in reversed(conditions):
        otherwise = F.when(condition, value).otherwise(otherwise)
    return otherwise


def randomness(token: Column) -> Column:
    """How far a token is from random characters of its alphabet; near 3 if it is random.

    The sum of three squared deviates: excess of chi-squared over that of equal
    frequencies, crossings of the alphabet's middle, and lag-one correlation.
    """
    *known, widest = ALPHABETS.items()
    alphabet = _case([(token.rlike(form), F.lit(letters)) for form, letters in known], F.lit(widest[1]))

    def battery(given: Column) -> Column:
        values, size, n = given.codes, F.char_length(given.alphabet), F.size(given.codes)
        middle = (size - 1) / 2
        squares = F.aggregate(
            F.array_distinct(F.split(token, "")), F.lit(0.0),
            lambda total, c: total + F.when(c == "", 0.0).otherwise(F.pow(n - F.char_length(F.replace(token, c, F.lit(""))), F.lit(2.0))))
        uneven = (squares * size / n - n - (size - 1)) / F.sqrt(2.0 * (size - 1) * (n - 1) / n)
        pairs = F.zip_with(F.slice(values, F.lit(1), n - 1), F.slice(values, F.lit(2), n - 1), lambda a, b: F.struct(
            ((a > middle) != (b > middle)).cast("double").alias("crossed"),
            ((a - middle) * (b - middle)).alias("product")))
        sums = F.aggregate(
            pairs, F.struct(F.lit(0.0).alias("crossed"), F.lit(0.0).alias("product")),
            lambda s, p: F.struct((s.crossed + p.crossed).alias("crossed"), (s.product + p.product).alias("product")))
        runs = (2 * sums.crossed - (n - 1)) / F.sqrt(n - 1)
        serial = sums.product / ((F.pow(size, F.lit(2.0)) - 1) / 12 * F.sqrt(n - 1))
        return F.pow(F.greatest(uneven, F.lit(0.0)), F.lit(2.0)) + runs * runs + serial * serial

    def judged(letters: Column) -> Column:
        codes = F.transform(F.filter(F.split(token, ""), lambda c: c != ""), lambda c: F.position(c, letters) - 1)
        return F.transform(F.array(F.struct(codes.alias("codes"), letters.alias("alphabet"))), battery)[0]

    # Within transform, the alphabet and then the codes are computed once a token, not once a character.
    return F.transform(F.array(alphabet), judged)[0]


def touches(spans: Column, token: Column) -> Column:
    """Whether a token overlaps one of several spans that are in order and apart, by binary search."""
    steps = F.array(*(F.lit(1 << n) for n in reversed(range(31))))
    before = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(spans, at + step - 1)["start"] < token.end, at + step).otherwise(at))
    return F.coalesce(F.get(spans, before - 1)["end"] > token.start, F.lit(False))


def step_of(token: Column) -> Column:
    return F.least(randomness(token) * STEPS_PER_UNIT, F.lit(LAST_STEP)).cast("int")


def _words(texts: DataFrame, text_col: str) -> DataFrame:
    """Every ``word`` of the texts once, in lower case if it occurs so.

    Long tokens are left out, as they may be secrets.
    """
    found = F.array_distinct(F.split(F.col(text_col), f"(?:{TOKEN}|[^A-Za-z])+"))
    words = texts.select(F.explode(found).alias("word")).where(F.col("word") != "").distinct()
    return words.groupBy(F.lower("word")).agg(F.max("word").alias("word")).select("word")


def _decoys(words: DataFrame, stretches: int) -> DataFrame:
    """``length_class`` and ``step`` of all words run together, in an order that a hash gives.

    Where the words are too few for that many stretches, they are run together in
    several orders, but no more than there are pairs of words. Blocks that are too short for
    a class give it what they have: shorter stretches look more random, which makes
    the limit stricter.
    """
    longest = SHORTEST[-1]
    n, letters = words.agg(F.count("word"), F.sum(F.char_length("word"))).first()
    orders = min(n * n, -(-stretches * longest // letters)) if n else 0
    place = F.xxhash64("order", "word")
    placed = words.select("word", F.explode(F.sequence(F.lit(1), F.lit(max(orders, 1)))).alias("order")).withColumn(
        "block", F.pmod(place, F.lit(n // WORDS_PER_BLOCK + 1)))
    # Blocks are small but take long to judge, so they are spread over a given number of tasks.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = placed.repartition(tasks, "order", "block").groupBy("order", "block").agg(F.array_sort(F.collect_list(F.struct(place.alias("place"), "word"))).alias("words"))
    whole = f"^.{{{SHORTEST[0]},{longest - 1}}}$|.{{{longest}}}"
    found = blocks.select(F.explode(F.regexp_extract_all(
        F.array_join("words.word", ""), F.lit(whole), F.lit(0))).alias("stretch"))
    cuts = F.array(*(F.struct(F.lit(c).alias("length_class"), F.substring("stretch", 1, n).alias("cut"))
                     for c, n in enumerate(SHORTEST)))
    return found.select(F.inline(cuts)).select("length_class", step_of(F.col("cut")).alias("step"))


def _limits(tokens: DataFrame, decoys: DataFrame, false_share: float) -> dict[tuple[int, bool], int]:
    """Per length class, with and without digits, the last step at which few enough decoys pass."""
    group = ["length_class", "digits"]
    judged = tokens.select(*group, "step", F.lit(False).alias("decoy")).unionByName(
        decoys.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("digits"), F.lit(True).alias("decoy")))
    up_to, every = Window.partitionBy(group).orderBy("step"), Window.partitionBy(group)
    counts = judged.groupBy(*group, "step").agg(
        F.count_if("decoy").alias("decoys"), F.count_if(~F.col("decoy")).alias("real"))
    passed = counts.select(
        *group, "step",
        ((F.sum("decoys").over(up_to) + 1) / (F.sum("decoys").over(every) + 1)).alias("decoy_rate"),
        (F.sum("real").over(up_to) / F.greatest(F.sum("real").over(every), F.lit(1))).alias("rate"))
    last = passed.where(F.col("decoy_rate") <= false_share * F.col("rate")).groupBy(group).agg(F.max("step").alias("step"))
    return {(row.length_class, row.digits): row.step for row in last.collect()}  # two rows per length class at most


def find_secrets(
    docs: DataFrame, *, false_share: float = 0.05, decoys: int = 10_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Spans of secrets in every text.

    Returns, for each input row, the id column, ``known`` and ``spans``: arrays
    of ``start``, ``place`` (order of kinds), ``end`` (exclusive, in
    characters) and ``kind``, sorted. ``known`` has ``assign`` (something
    called a password, secret, token or API key and given a value of at least
    six characters), ``access`` (access-key ids) and ``hex`` (24 or more hex
    digits). ``spans`` adds ``random``: tokens of 16 or more characters, with
    letters, that pass the randomness tests and touch no known span.
    ``false_share`` bounds the expected share of ordinary text among them; a
    corpus with too little text to tell yields none. Tokens with digits and
    tokens of letters alone have limits of their own, as most of the latter
    are long words. The limits come from every word of all texts; where these make
    fewer than ``decoys`` stretches, words are used in several orders. So the same text
    can get other ``random`` spans in another corpus.

    A null text has no spans; rows are judged one by one, so repeated rows get
    equal results, and ids may be null. Other columns are ignored.
    """
    staging = Staging(docs.sparkSession, checkpoint_root(docs.sparkSession))
    text = F.coalesce(F.col(text_col), F.lit(""))

    def kind(name: str, place: int, found: Column) -> Column:
        return F.transform(found, lambda s: F.struct(
            s.start.alias("start"), F.lit(place).alias("place"), s.end.alias("end"), F.lit(name).alias("kind")))

    assigned = kind("assign", 0, F.filter(
        spans(text, ASSIGN), lambda s: F.char_length(F.regexp_extract(s.found, ASSIGN, 1)) >= 6))
    known = F.array_sort(F.concat(
        "assigned", kind("access", 1, spans(text, ACCESS)), kind("hex", 2, spans(text, HEX))))
    tokens = F.transform(spans(text, TOKEN), lambda s: F.struct(
        s.start.alias("start"), s.end.alias("end"),
        sum(((F.char_length(s.found) >= n).cast("int") for n in LENGTHS), F.lit(0)).alias("length_class"),
        s.found.rlike("[0-9]").alias("digits"), s.found.rlike("[A-Za-z]").alias("letters"),
        s.found.rlike(f"{ACCESS}|{HEX}").alias("known"),
        step_of(s.found).alias("step")))
    found = staging.stage(
        docs.select(F.col(id_col), text.alias(text_col), assigned.alias("assigned"))
        .select(id_col, "assigned", known.alias("known"), tokens.alias("tokens")), "found")

    def unexplained(token: Column) -> Column:
        return token.letters & ~token.known & ~touches(F.col("assigned"), token)

    limits = _limits(
        found.select(F.inline(F.filter("tokens", unexplained))), _decoys(staging.stage(_words(docs, text_col), "words"), decoys),
        false_share)

    def is_random(token: Column) -> Column:
        limit = _case([((token.length_class == c) & (token.digits == digits), F.lit(step))
                       for (c, digits), step in limits.items()], F.lit(-1))
        return unexplained(token) & (token.step <= limit)

    random = F.filter("tokens", is_random)
    return found.select(id_col, "known", F.array_sort(F.concat("known", kind("random", 3, random))).alias("spans"))
