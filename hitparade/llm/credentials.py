"""Secrets in texts, with credentials put together from several parts.

Some secrets are plain from their own form: a value assigned to ``password``,
an access key id, a long run of hexadecimal digits. Others only look like
noise: a random string may be anything, until an account id stands next to it.
The scan therefore also collects weak candidates of three kinds (identifiers,
secrets and endpoints), and an interval join reports a weak candidate only when
the parts that complete it lie within the same scope, a stretch of text around
it:

* a weak secret needs an identifier,
* a weak identifier needs a secret,
* an endpoint needs both.

Spans that are plain on their own count as parts as well. An identifier whose value
is such a span still counts as an identifier, but is not reported a second time.
Hexadecimal digits inside an endpoint belong to its address and are no secret for it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.batches import slices
from hitparade.plans.workspace import checkpointed

#: How far apart, in code points, the parts of one credential may start.
SCOPE_CHARS = 400
MIN_ENTROPY = 3.2

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
IDENTIFIER = re.compile(
    r"""(?i:client|account|tenant|user|access)[_-]?(?i:id|name|key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{4,}+)""",
    re.ASCII,
)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}+(?![A-Za-z0-9+/_=-])")
ENDPOINT = re.compile(r"(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]{4,}", re.ASCII)

Span = tuple[str, int, int]


def plain_spans(text: str) -> list[Span]:
    """Spans that are secrets by their own form: (kind, start, end) in code points."""
    found: list[Span] = []
    lowered = text.lower()
    if any(word in lowered for word in ("passw", "secret", "token", "key")):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def looks_random(value: str) -> bool:
    """Letters and digits mixed, with nearly as many different characters as chance would give."""
    if not (re.search("[0-9]", value) and re.search("[A-Za-z]", value)):
        return False
    shares = [n / len(value) for n in Counter(value).values()]
    return -sum(p * math.log2(p) for p in shares) >= MIN_ENTROPY


def weak_spans(text: str, plain: list[Span]) -> list[Span]:
    """Candidates that need company.

    Secrets that overlap a plain span are left out, and identifiers that do are
    of the kind "named": they complete other parts only.
    """
    found = [("secret", *m.span()) for m in RANDOM.finditer(text) if looks_random(m[0])]
    if ":" in text or "=" in text:
        found += [("identifier", *m.span()) for m in IDENTIFIER.finditer(text)]
    if "://" in text:
        found += [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)]
    taken = sorted((a, b) for _, a, b in plain)
    free, i = [], 0
    for kind, start, end in sorted(found, key=lambda s: s[1]):
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if i == len(taken) or taken[i][0] >= end or kind == "endpoint":
            free.append((kind, start, end))
        elif kind == "identifier":
            free.append(("named", start, end))
    return free


def scan(docs: DataFrame) -> DataFrame:
    """doc_id and the arrays ``plain`` and ``weak`` of (kind, start, end) per document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            plain = [plain_spans(t or "") for t in batch["text"]]
            weak = [weak_spans(t or "", p) for t, p in zip(batch["text"], plain)]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "plain": [[dict(zip(("kind", "start", "end"), s)) for s in p] for p in plain],
                "weak": [[dict(zip(("kind", "start", "end"), s)) for s in w] for w in weak],
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    span = "array<struct<kind: string, start: long, end: long>>"
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, plain {span}, weak {span}")


def _near(parts: DataFrame, others: DataFrame, scope: int) -> DataFrame:
    """``parts`` that start within ``scope`` of one of ``others`` in the same document.

    Hexadecimal digits inside an endpoint do not complete it.

    Both sides are cut into stretches of ``scope`` code points; a part looks
    into its own and the two next to it, so a document with very many parts
    is never compared with itself as a whole.
    """
    stretch = F.floor(F.col("start") / scope)
    left = parts.withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1)))
    right = others.select("row", F.col("kind").alias("other_kind"), F.col("start").alias("other_start"),
                          stretch.alias("other_stretch"))
    own_address = (
        (F.col("kind") == "endpoint") & (F.col("other_kind") == "hex")
        & (F.col("other_start") >= F.col("start")) & (F.col("other_start") < F.col("end"))
    )
    return left.join(
        right,
        (left["row"] == right["row"]) & (F.col("stretch") == F.col("other_stretch"))
        & (F.abs(F.col("start") - F.col("other_start")) <= scope) & ~own_address,
        "left_semi",
    ).drop("stretch").distinct()


def find_secrets(docs: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """doc_id, plain and linked: all secrets of every document.

    ``plain`` holds spans that are secrets by their own form (assign, access,
    hex), ``linked`` the weak candidates completed by other parts (secret,
    identifier, endpoint); both are arrays of (kind, start, end), never null,
    with ends exclusive and positions in code points. A null text has none. Repeated
    rows are scanned one by one, other columns are ignored, and an empty table
    gives an empty result.
    """
    scanned = checkpointed(scan(docs).withColumn("row", F.monotonically_increasing_id()))
    plain = scanned.select("row", F.explode("plain").alias("s")).select("row", "s.*")
    weak = scanned.select("row", F.explode("weak").alias("s")).select("row", "s.*")
    identifiers = plain.where("kind = 'access'").unionByName(weak.where("kind in ('identifier', 'named')"))
    secrets = plain.where("kind != 'access'").unionByName(weak.where("kind = 'secret'"))
    linked = (
        _near(weak.where("kind = 'secret'"), identifiers, scope)
        .unionByName(_near(weak.where("kind = 'identifier'"), secrets, scope))
        .unionByName(_near(_near(weak.where("kind = 'endpoint'"), identifiers, scope), secrets, scope))
        .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("linked"))
    )
    none = F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")
    return scanned.join(linked, "row", "left").select(
        "doc_id", "plain", F.coalesce("linked", none).alias("linked")
    )
