"""Personal data in texts: fixed formats, then identifiers found by their context.

Email addresses, IP addresses, card and phone numbers have formats of their
own. Other identifiers don't, but they stand in the same contexts: the known
entities, long random keys and a few telling words induce lexical patterns (the
one or two words before an entity), patterns and the identifiers that they precede form a graph, and
confidence spreads over it for a few rounds. Identifiers that a confident
pattern precedes are added. Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from centerline.operators.ordering import stored

#: Patterns match as their plain forms would, without backtracking on long runs of text:
#: email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+, ip [0-9]+ four times with dots between,
#: card [0-9]([\x20-]?[0-9])+ with 13 digits or more, phone \+[0-9][\x20().0-9-]+[0-9].
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What may be an identifier, with 6 letters and digits at least and a digit among them: an account number in groups of
#: four (IBAN), digits in blocks, or one word with inner hyphens and underscores.
CANDIDATE = (
    r"(?<![A-Za-z0-9])(?<![A-Za-z0-9][_-])(?:"
    r"[A-Za-z]{2}[0-9]{2}(?:(?: [A-Z]{4}){0,2} (?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){2,8}+(?: (?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?+(?![A-Za-z0-9])"
    r"|[0-9](?:[ -]?[0-9]){5,}+(?![_-]?[A-Za-z0-9])"
    r"|(?=[A-Za-z]*+(?:[_-][A-Za-z]++)*+[_-]?[0-9])[A-Za-z0-9](?:[_-]?[A-Za-z0-9]){5,}+)")
#: Words that announce an identifier by themselves.
TELLING = ("token", "password", "passwd", "secret", "api_key", "apikey", "ssn", "passport", "account", "iban")
ROUNDS = 3
#: Confidence from which on a pattern discovers identifiers, and the doubt that few instances leave.
CONFIDENT, DOUBT = 0.8, 2.0

#: Long keys of mixed letters and digits are no words or amounts: where they stand, identifiers are expected.
KEY = "^(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{32,}$"
#: Distinct entities that a pattern needs; with fewer, doubt keeps it below the confidence asked for.
FEWEST = 8
#: Patterns up to this number are sent to all tasks that count words; with more, all words are counted first.
PATTERNS_AT_ONCE = 100_000
#: Items of an array worked on together, so that arrays grow in short pieces.
CHUNK = 256

_SPAN = "array<struct<start: int, end: int, value: string, before: string, pair: string>>"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: Characters that part words, beside white space.
_PARTING = " \t\n\x0b\f\r\"'=:("


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once."""
    return F.transform(F.array(value), use)[0]


def _chunks(items: Column) -> Column:
    return _with(items, lambda every: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(every) - 1) / CHUNK).cast("int")),
        lambda c: F.slice(every, c * CHUNK + 1, F.lit(CHUNK))))


def _scan(items: Column, start: int, step: Callable[[Column, Column], Column],
          made: Callable[[Column, Column], Column], kind: str) -> Column:
    """``made(state, item)`` for each item of a filled array; ``step(state, item)`` gives the state after it."""
    def through(chunk: Column, state: Column) -> Column:
        return F.aggregate(chunk, F.struct(state.alias("state"), F.array().cast(kind).alias("out")), lambda done, x: F.struct(
            step(done["state"], x).alias("state"), F.concat(done["out"], F.array(made(done["state"], x))).alias("out")),
            lambda done: done["out"])

    return _with(_chunks(items), lambda chunks: F.flatten(F.zip_with(chunks, F.aggregate(
        F.slice(chunks, F.lit(1), F.size(chunks) - 1), F.array(F.lit(start)),
        lambda done, chunk: F.concat(done, F.array(F.aggregate(chunk, F.element_at(done, -1), step)))), through)))


def find_all(text: Column, pattern: str) -> Column:
    """Start, end (code points), value, preceding word and preceding two words of each match, leftmost first."""
    def steps(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        plain = lambda gap: F.rtrim(F.translate(F.lower(gap), _PARTING, " " * len(_PARTING)))
        last = lambda words: F.substring_index(words, " ", -1)
        return F.zip_with(gaps, found, lambda gap, value: _with(plain(gap), lambda words: F.struct(
            F.char_length(gap).alias("skip"), F.char_length(value).alias("size"), value.alias("value"),
            last(words).alias("before"), F.ltrim(F.concat_ws(" ", last(F.rtrim(words.substr(
                F.lit(1), F.char_length(words) - F.char_length(last(words))))), last(words))).alias("pair"))))

    placed = _scan(_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), steps), 0,
                   lambda at, x: at + x["skip"] + x["size"],
                   lambda at, x: F.struct((at + x["skip"]).alias("start"), (at + x["skip"] + x["size"]).alias("end"),
                                          x["value"].alias("value"), x["before"].alias("before"), x["pair"].alias("pair")),
                   _SPAN)
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(_SPAN))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.char_length(digits)
    return {"email": F.lit(True), "ip": value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
            "card": size.between(13, 19) & F.call_function("luhn_check", digits), "phone": size.between(9, 15)}[kind]


def _valid_spans(kind: str) -> Column:
    return F.transform(F.filter(f"_{kind}", lambda s: _valid(kind, s["value"])),
                       lambda s: s.withField("kind", F.lit(kind)))


def base_entities(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` and ``others``: spans of the fixed kinds, and of possible identifiers beside them."""
    text = F.coalesce("text", F.lit(""))
    hints = {"email": text.contains("@"), "phone": text.contains("+")}
    empty = F.array().cast(_SPAN)
    found = docs.select("*", *[F.when(hints.get(k, text.rlike("[0-9]{1}")), find_all(text, p)).otherwise(empty).alias(f"_{k}")
                               for k, p in KINDS.items()],
                        F.when(text.rlike("[0-9]"), find_all(text, CANDIDATE)).otherwise(empty).alias("_other"))
    base = F.concat(*map(_valid_spans, KINDS))
    found = found.withColumn("base", base)
    return (found.withColumn("others", F.when(F.size("_other") > 0, _apart(F.col("_other"), F.col("base")))
                             .otherwise(F.array().cast(_SPAN)))
            .drop(*[f"_{k}" for k in KINDS], "_other"))


def _apart(spans: Column, taken: Column) -> Column:
    """Those of ``spans``, which don't overlap each other, that overlap none of ``taken``."""
    marked = F.array_sort(F.concat(
        F.transform(taken, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(None).cast(
            _SPAN[6:-1]).alias("span"))),
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s.alias("span")))))
    kind = f"array<struct<start: int, end: int, span: {_SPAN[6:-1]}>>"
    # From the left, a span goes if a taken one that begins before it reaches into it; from the right, if one begins in it.
    left = _scan(marked, 0, lambda reach, x: F.when(x["span"].isNull(), F.greatest(reach, x["end"])).otherwise(reach),
                 lambda reach, x: F.when(x["span"].isNull() | (reach <= x["start"]), x), kind)
    right = _scan(F.reverse(F.filter(left, lambda x: x.isNotNull())), 2**31 - 1,
                  lambda first, x: F.when(x["span"].isNull(), x["start"]).otherwise(first),
                  lambda first, x: F.when(first >= x["end"], x["span"]), _SPAN)
    return F.reverse(F.filter(right, lambda x: x.isNotNull()))


def _occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, everywhere): how often each pattern of one or two words occurs in all texts."""
    def terms(words: Column) -> Column:
        return F.concat(words, F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b)))

    split = F.split(F.lower("text"), r"[\s\"'=:(]+")
    terms = docs.where(F.length("text") > 0).select(F.explode(_with(split, terms)).alias("pattern"))
    count = F.count(F.lit(1)).alias("everywhere")
    if patterns.count() <= PATTERNS_AT_ONCE:
        return terms.join(F.broadcast(patterns), "pattern").groupBy("pattern").agg(count)
    return terms.groupBy("pattern").agg(count).join(patterns, "pattern")


def confident_patterns(found: DataFrame, docs: DataFrame, telling: Sequence[str] = TELLING) -> DataFrame:
    """(pattern): one or two words that reliably precede personal data, by scores spread over the graph.

    A pattern's confidence is the score that follows it, divided by all its
    occurrences in the texts, less for few distinct entities. An unknown
    identifier's score is that of its best pattern, other than the one judged.
    """
    seeds = [found.select(F.inline("base")).drop("kind").withColumn("seed", F.lit(1.0)),
             found.select(F.inline("others")).withColumn("seed", F.col("value").rlike(KEY).cast("double"))]
    links = (seeds[0].union(seeds[1]).where("before <> ''")
             .select(F.explode(F.array_distinct(F.array("before", "pair"))).alias("pattern"), "value", "seed")
             .groupBy("pattern", "value").agg(F.max("seed").alias("seed"), F.count(F.lit(1)).alias("times")))
    links = stored(links, "links")
    told = F.col("pattern").isin(*telling) if telling else F.lit(False)
    patterns = stored(links.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).where((F.col("n") >= FEWEST) | told)
                      .select("pattern"), "patterns")
    everywhere = stored(_occurrences(docs, patterns), "words")
    links = stored(links.join(patterns, "pattern"), "links")
    scored = links.withColumn("score", F.col("seed"))
    for step in range(ROUNDS):
        rated = scored.groupBy("pattern").agg(
            F.sum(F.col("score") * F.col("times")).alias("_score"), F.sum("times").alias("_times"),
            F.count_if(F.col("score") > 0).alias("_distinct")).join(everywhere, "pattern", "left").select(
            "pattern", F.when(told, 1.0).otherwise(
                F.col("_score") / F.greatest("_times", "everywhere") * F.col("_distinct") / (F.col("_distinct") + DOUBT)
            ).alias("sure"))
        if step < ROUNDS - 1:
            rated = links.join(rated, "pattern")
            best = rated.groupBy("value").agg(F.max(F.struct("sure", "pattern")).alias("best"))
            rated = stored(rated.join(best, "value"), "rated")
            second = (rated.where(~F.endswith("pattern", "best.pattern") & ~F.endswith("best.pattern", "pattern"))
                      .groupBy("value").agg(F.max("sure").alias("second")))
            # A pattern of two words and its own last word are one context, not two that confirm each other.
            same = F.endswith("pattern", "best.pattern") | F.endswith("best.pattern", "pattern")
            other = F.when(same, F.coalesce("second", F.lit(0.0))).otherwise(F.col("best.sure"))
            scored = stored(rated.join(second, "value", "left").select(
                "pattern", "value", "times", F.greatest("seed", other).alias("score")), "scores")
    return rated.where(F.col("sure") >= CONFIDENT).select("pattern")


_PLAIN = "array<struct<start: int, end: int, value: string, kind: string>>"


def _identified(docs: DataFrame, telling: Sequence[str]) -> DataFrame:
    """``docs`` with ``base`` and ``more``; each row keeps its own spans, so copies never meet."""
    found = stored(base_entities(docs).withColumn("_row", F.monotonically_increasing_id()), "entities")
    patterns = confident_patterns(found.select("base", "others"), docs, telling)
    discovered = (found.select("_row", F.inline("others"))
                  .select("_row", "start", "end", "value", F.explode(F.array_distinct(F.array("before", "pair"))).alias("pattern"))
                  .join(patterns, "pattern")
                  .groupBy("_row").agg(F.array_sort(F.collect_set(F.struct(
                      "start", "end", "value", F.lit("id").alias("kind")))).alias("more")))
    return (found.join(discovered, "_row", "left")
            .withColumn("base", F.transform("base", lambda s: F.struct(s["start"], s["end"], s["value"], s["kind"])).cast(_PLAIN))
            .withColumn("more", F.coalesce("more", F.array().cast(_PLAIN))).drop("_row", "others"))


def personal_data(docs: DataFrame, telling: Sequence[str] = TELLING) -> DataFrame:
    """``docs`` without text, with ``base`` and ``more``: arrays of (kind, start, end, value) by place.

    ``base`` has the fixed kinds in their order, ``more`` the identifiers (kind
    id) discovered by patterns; ``telling`` words are patterns from the start.
    Places count code points, ends are exclusive. Null and empty texts have
    none; repeated rows are treated alike.
    """
    return _identified(docs, telling).drop("text")


def listed(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, mark: str = "<{kind}>") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; other columns and null texts stay."""
    before, after = mark.split("{kind}")
    columns = [F.col(c).alias(f"_own{k}") if c != "text" else F.col(c) for k, c in enumerate(docs.columns)]
    # Where each span begins, and the end of all before it; a span inside earlier ones leaves no mark.
    cuts = _scan(F.array_sort(F.concat("base", "more")), 0, lambda at, s: F.greatest(at, s["end"]),
                 lambda at, s: F.struct(at.alias("at"), s["start"].alias("start"), F.greatest(at, s["end"]).alias("end"),
                                        s["kind"].alias("kind")), "array<struct<at: int, start: int, end: int, kind: string>>")

    def replaced(chunk: Column) -> Column:
        first = chunk[0]["at"]
        return _with(F.substring("text", first + 1, F.element_at(chunk, -1)["end"] - first), lambda part: F.array_join(
            F.transform(chunk, lambda c: F.when(c["start"] < c["at"], "").otherwise(F.concat(
                F.substring(part, c["at"] - first + 1, c["start"] - c["at"]), F.lit(before), c["kind"], F.lit(after)))), ""))

    text = _with(cuts, lambda every: F.concat(
        F.array_join(F.transform(_chunks(every), replaced), ""),
        F.substring("text", F.element_at(every, -1)["end"] + 1, F.char_length("text"))))
    marked = _identified(docs.select(*columns), TELLING).withColumn(
        "text", F.when(F.size("base") + F.size("more") > 0, text).otherwise(F.col("text")))
    return marked.select(*[F.col("text" if c == "text" else f"_own{k}").alias(c) for k, c in enumerate(docs.columns)])
