"""Personal data in texts, with weak labelers that vote on doubtful spans.

E-mail and network addresses, card numbers and international phone numbers are
plain from their form. Other numbers (a local phone number, a social security
number) look much like dates, prices or part numbers. For those, several cheap
labelers vote, each of which may abstain:

* the shape of the number (a regular expression),
* a gazetteer of area and number prefixes reserved for people or for services,
* words before and after the number.

Expectation-maximisation estimates how reliable each labeler is from how often
they agree, without any labelled data. The resulting probabilities train a last
classifier on features of the span itself (its shape and the word before it),
which also decides where the labelers are silent.

Spans are found by cutting a text at every match: the lengths of the pieces and
matches before a span add up to its place. Everything is a DataFrame expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.plans.workspace import checkpointed

# Possessive repeats and the tests of the character before keep the search linear in
# texts that are one long run of digits or letters.
_MAIL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:(?<!{_MAIL})|\G){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Numbers that are complete by their groups, so that another may follow after a space.
_COMPLETE = (
    r"\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}-[0-9]{4}"
    r"|0[1-9](?:[ .-][0-9]{2}){4}|0[0-9]{2,4}[ /-][0-9]{5,9}"
)
#: The doubtful spans: complete numbers, and any others of 7 to 13 digits. A comma ends both.
NUMBER = (
    rf"(?=[(0-9])(?<![0-9A-Za-z+./-])(?:(?:{_COMPLETE})(?![0-9A-Za-z@])(?![./-][0-9])"
    r"|[(0-9](?:[ ()./-]{0,2}[0-9]){6,12}+(?![0-9A-Za-z@])(?![ ()./-]{1,2}[0-9]))"
)
CONTEXT_CHARS = 40

#: Words that announce a person's number, and words that announce other numbers.
PERSONAL_CUES = (
    "phone", "tel", "telephone", "mobile", "cell", "call", "fax", "whatsapp", "ssn", "social security",
    "passport", "telefon", "handy", "anruf", "rufen", "téléphone", "portable", "appelez", "teléfono", "móvil",
    "llame", "contact", "kontakt",
)
OTHER_CUES = (
    "isbn", "issn", "version", "order", "invoice", "price", "total", "part", "page", "serial", "article",
    "bestellung", "rechnung", "preis", "seite", "commande", "facture", "prix", "pedido", "factura", "precio",
)
#: Prefixes kept for service lines and never given to a person.
SERVICE_PREFIXES = ("000", "800", "833", "844", "855", "866", "877", "888", "900", "911")
LABELERS = ("shape", "prefix", "context")
ROUNDS = 50
PRIOR = 0.3


def _pieces(text: Column, kind: str, pattern: str, might: Column) -> Column:
    """Every match with the length of the text before it and the words on both sides."""
    cut, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sides = F.transform(cut, lambda p: F.struct(
        F.char_length(p).alias("gap"), F.right(p, F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(p, F.lit(CONTEXT_CHARS)).alias("after")))
    zipped = F.arrays_zip(found.alias("value"), sides.alias("side"), F.slice(sides, 2, F.size(sides)).alias("next"))
    rows = F.transform(F.filter(zipped, lambda z: z["value"].isNotNull()), lambda z: F.struct(
        F.lit(kind).alias("kind"), z["value"].alias("value"), z["side"]["gap"].alias("gap"),
        z["side"]["before"].alias("before"), z["next"]["after"].alias("after")))
    return F.when(might, rows)


def luhn_valid(digits: Column) -> Column:
    """Whether the check digit of a string of digits fits."""

    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    places = F.sequence(F.lit(1), F.char_length(digits))
    return F.aggregate(F.transform(places, worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid() -> Column:
    """Whether a match of its kind holds up: address parts, check digit, number of digits."""
    value, digits = F.col("value"), _digits(F.col("value"))
    small = F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    return (
        F.when(F.col("kind") == "ip", small)
        .when(F.col("kind") == "card", luhn_valid(digits))
        .when(F.col("kind") == "phone", F.char_length(digits).between(8, 15))
        .otherwise(True)
    )


def find_matches(docs: DataFrame) -> DataFrame:
    """doc_id, row (one number per document row) and found: every match with its surroundings."""
    text = F.col("text")
    digit = text.rlike("[0-9]")
    kinds = [
        _pieces(text, "email", EMAIL, text.contains("@")),
        _pieces(text, "ip", IP, digit),
        _pieces(text, "card", CARD, digit),
        _pieces(text, "phone", PHONE, text.contains("+")),
        _pieces(text, "number", NUMBER, digit),
    ]
    none = F.array().cast(
        "array<struct<kind: string, value: string, gap: int, before: string, after: string>>")
    return docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        F.flatten(F.array(*[F.coalesce(k, none) for k in kinds])).alias("found"),
    )


def locate(matches: DataFrame) -> DataFrame:
    """One row per valid match: row, kind, value, before, after, start and end in code points."""
    each = matches.select("row", F.posexplode("found").alias("at", "m")).select("row", "at", "m.*")
    before = Window.partitionBy("row", "kind").orderBy("at")
    size = F.char_length("value")
    end = F.sum((F.col("gap") + size).cast("long")).over(before)
    return each.select("row", "kind", "value", "before", "after", (end - size).alias("start"), end.alias("end")).where(
        _is_valid()
    )


def _votes(value: Column, before: Column, after: Column) -> Column:
    """One vote per labeler: 1 personal, -1 not, 0 silent."""
    digits = _digits(value)

    def says(yes: Column, no: Column) -> Column:
        return F.when(no, -1).when(yes, 1).otherwise(0).cast("int")

    def named(words: tuple[str, ...], where: Column) -> Column:
        return F.lower(where).rlike(rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})")

    shape = says(
        value.rlike(r"^(?:\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|0[0-9]{2,4}[ /-][0-9 -]{5,9})$"),
        value.rlike(r"^(?:[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{1,4}|[0-9]+)$"),
    )
    prefix = says(F.lit(False), F.substring(digits, 1, 3).isin(*SERVICE_PREFIXES))
    context = says(named(PERSONAL_CUES, before), named(OTHER_CUES, before) | named(("eur", "usd", "kg", "km"), F.left(after, F.lit(6))))
    return F.struct(shape.alias("shape"), prefix.alias("prefix"), context.alias("context"))


def fit_labelers(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """The probability that a span is personal, for every pattern of votes that occurs.

    ``counts`` says how often each pattern occurs. Every labeler has a chance to
    be right when it votes, alike for both answers; silence says nothing.
    Rounds alternate between the spans' probabilities and those chances.
    """
    prior, right = PRIOR, [0.8] * len(LABELERS)
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS):
        for votes in counts:
            yes, no = prior, 1 - prior
            for vote, r in zip(votes, right):
                if vote:
                    yes, no = yes * (r if vote > 0 else 1 - r), no * (1 - r if vote > 0 else r)
            chance[votes] = yes / (yes + no)
        # A few imagined spans keep every estimate away from 0 and 1.
        total = sum(counts.values())
        prior = (10 * PRIOR + sum(chance[v] * n for v, n in counts.items())) / (10 + total)
        for i in range(len(right)):
            cast = sum(n for v, n in counts.items() if v[i])
            hits = sum(n * (chance[v] if v[i] > 0 else 1 - chance[v]) for v, n in counts.items() if v[i])
            right[i] = min(0.99, max(0.55, (8 + hits) / (10 + cast)))
    return chance


def classify(numbers: DataFrame) -> DataFrame:
    """Of the doubtful spans, those that are personal data.

    The span's own features are weighed by how much more often they occur with
    probably personal spans than with others, and the labelers' verdict is added.
    """
    voted = numbers.withColumn("votes", _votes(F.col("value"), F.col("before"), F.col("after")))
    patterns = voted.groupBy(*[f"votes.{x}" for x in LABELERS]).count().collect()  # at most 27 rows
    if not patterns:
        return numbers
    chance = fit_labelers({tuple(r[x] for x in LABELERS): r["count"] for r in patterns})
    key = F.concat_ws(",", *[F.col(f"votes.{x}").cast("string") for x in LABELERS])
    table = F.create_map(*[F.lit(x) for v, p in chance.items() for x in (",".join(map(str, v)), p)])
    features = voted.withColumns({
        "p": table[key],
        "form": F.regexp_replace("value", "[0-9]", "9"),
        "word": F.lower(F.regexp_extract("before", r"(\p{L}+)[^\p{L}]*$", 1)),
    })
    for name in ("form", "word"):
        weight = features.groupBy(name).agg(
            F.log((F.sum("p") + 1) / (F.sum(1 - F.col("p")) + 1)).alias(f"{name}_weight"))
        features = features.join(weight, name)
    share = sum(chance[tuple(r[x] for x in LABELERS)] * r["count"] for r in patterns) / sum(r["count"] for r in patterns)
    odds = math.log(share / (1 - share))
    logit = F.log(F.col("p") / (1 - F.col("p")))
    score = (logit + (F.col("form_weight") - odds) / 2 + (F.col("word_weight") - odds) / 2)
    return features.where(score > 0).select(*numbers.columns)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, plain and voted: all personal data of every document.

    ``plain`` has the spans that are clear from their form (email, ip, card,
    phone), ``voted`` the other numbers (number) that the labelers and the
    classifier take for personal and that overlap no plain span; both are
    arrays of (kind, start, end), never null, in code points with exclusive ends. A null
    or empty text has none. Repeated rows are searched one by one, other columns
    are ignored, and an empty table gives an empty result.
    """
    matches = checkpointed(find_matches(docs))
    spans = checkpointed(locate(matches))
    plain = spans.where("kind != 'number'")
    numbers = spans.where("kind = 'number'")
    # An overlapping plain span starts within the number or reaches into it: as
    # spans of one kind don't overlap, the last end so far tells.
    order = Window.partitionBy("row").orderBy("start", "end")
    reach = F.max(F.when(F.col("kind") != "number", F.col("end")))
    follow = F.min(F.when(F.col("kind") != "number", F.col("start")))
    free = (
        spans.join(numbers.select("row").distinct(), "row", "left_semi")
        .withColumn("reach", reach.over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("follow", follow.over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .where("kind = 'number' and coalesce(reach <= start, true) and coalesce(follow >= end, true)")
        .select(*spans.columns)
    )
    span = F.struct("kind", "start", "end")
    listed = (
        plain.select("row", span.alias("s"), F.lit(True).alias("is_plain"))
        .unionByName(classify(checkpointed(free)).select("row", span.alias("s"), F.lit(False).alias("is_plain")))
        .groupBy("row")
        .agg(F.collect_list(F.when(F.col("is_plain"), F.col("s"))).alias("plain"),
             F.collect_list(F.when(~F.col("is_plain"), F.col("s"))).alias("voted"))
    )
    none = F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")
    return matches.select("doc_id", "row").join(listed, "row", "left").select(
        "doc_id", *[F.coalesce(c, none).alias(c) for c in ("plain", "voted")]
    )
