"""Finding personal data with patterns, and secrets by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers follow strict
patterns; what matches and passes its check is reported.

Passwords and access keys have no such pattern. Long tokens that mix letters and
digits are candidates for them. Three labelers vote on each candidate: a pattern
(known key formats), a gazetteer (words that name a secret) and the context (an
equals sign or colon before the value). Expectation-maximisation estimates from
the agreement of the votes how reliable each labeler is. The probabilities that
follow train the final classifier, naive Bayes over the votes and the shape of
the token, which decides on every candidate.

Counts of vote and shape patterns are all that reaches the driver; there are at
most 8 x 24 of them. Null texts hold nothing. Positions are code points, with the
end exclusive.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.llm.tables import saved

#: A match never starts inside a run of its own first characters, except right
#: after the match before it. That keeps matching linear in long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Tokens of at least 12 characters with a letter and a digit.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_=:-])(?=[A-Za-z+/_=:-]*+[0-9])(?=[0-9+/_=:-]*+[A-Za-z])[A-Za-z0-9+/_=:-]{12,}+"
)
KEY_FORMAT = r"(AKIA|ASIA)[0-9A-Z]{16}|gh[opsu]_[A-Za-z0-9]{20}|(^|[=:])[0-9a-f]{16,}$"
SECRET_WORD = r"(?i)passw|pwd|secret|token|api_?key|akia"
ASSIGNMENT = r"[=:][^=:]{6,}$"

EM_ROUNDS = 50

#: Matches whose places are summed up in one go.
FOLD = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def no_places() -> Column:
    return F.array().cast("array<struct<start:int,end:int,match:string>>")


def places(text: Column, pattern: str) -> Column:
    """(start, end, match) of every match, from the lengths of the matches and
    of the pieces between them."""

    def located(matches: Column) -> Column:
        pieces = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
        pairs = F.zip_with(matches, pieces, lambda m, p: F.struct(F.length(p).alias("gap"), m.alias("match")))
        return F.when(F.size(matches) > 0, bound(pairs, running_places)).otherwise(no_places())

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def running_places(pairs: Column) -> Column:
    """The places of (gap, match) pairs. A fold copies its list at every step, so it only
    runs over ``FOLD`` pairs at a time, each time from the sum of all lengths before."""
    folds = F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / FOLD).cast("int"))

    def part(fold: Column) -> Column:
        return F.slice(pairs, fold * FOLD + 1, F.lit(FOLD))

    def step(state: Column, pair: Column) -> Column:
        first = state["at"] + pair["gap"]
        last = first + F.length(pair["match"])
        found = F.struct(first.alias("start"), last.alias("end"), pair["match"].alias("match"))
        return F.struct(last.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    def placed(fold: Column, lengths: Column) -> Column:
        before = F.aggregate(F.slice(lengths, F.lit(1), fold), F.lit(0), lambda total, n: total + n)
        start = F.struct(before.alias("at"), no_places().alias("found"))
        return F.aggregate(part(fold), start, step, lambda state: state["found"])

    lengths = F.transform(
        folds, lambda fold: F.aggregate(part(fold), F.lit(0), lambda total, p: total + p["gap"] + F.length(p["match"]))
    )
    return bound(lengths, lambda known: F.flatten(F.transform(folds, lambda fold: placed(fold, known))))


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def is_ip(match: Column) -> Column:
    part = lambda p: F.ltrim(p, F.lit("0"))
    return F.forall(F.split(match, r"\."), lambda p: (F.length(part(p)) < 3) | ((F.length(part(p)) == 3) & (part(p) <= "255")))


def is_card(match: Column) -> Column:
    """13 to 19 digits that pass the Luhn check."""
    number = F.reverse(digits(match))
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2)
    values = F.transform(F.split(number, ""), lambda c, i: doubled(F.coalesce(c.cast("int"), F.lit(0)), i))
    total = F.aggregate(values, F.lit(0), lambda a, d: a + d)
    return F.when(F.length(number).between(13, 19), total % 10 == 0).otherwise(False)


def is_phone(match: Column) -> Column:
    return F.length(digits(match)).between(9, 15)


BASE_KINDS = (
    ("email", EMAIL, lambda m: F.lit(True)),
    ("ip", IP, is_ip),
    ("card", CARD, is_card),
    ("phone", PHONE, is_phone),
)


def votes(token: Column) -> Column:
    """One bit for each labeler that calls the token a secret."""
    return sum(
        (token.rlike(pattern).cast("int") * (1 << bit) for bit, pattern in enumerate((KEY_FORMAT, SECRET_WORD, ASSIGNMENT))),
        F.lit(0),
    )


def shape(token: Column) -> Column:
    """Length and share of digits in coarse steps: at most 24 shapes."""
    share = F.length(digits(token)) / F.length(token)
    return (F.least(F.length(token) / 8, F.lit(5)).cast("int") * 4 + F.least(share * 4, F.lit(3)).cast("int")).cast("int")


def estimate_votes(counts: dict[int, int]) -> dict[int, float]:
    """The chance that a candidate is a secret, for each pattern of votes, by
    expectation-maximisation over independent labelers (Dawid and Skene)."""
    total = sum(counts.values())
    chance = {v: (v.bit_count() + 0.5) / 4 for v in counts}
    for _ in range(EM_ROUNDS):
        secret = sum(n * chance[v] for v, n in counts.items())
        hit = [(sum(n * chance[v] for v, n in counts.items() if v >> b & 1) + 0.5) / (secret + 1) for b in range(3)]
        slip = [(sum(n * (1 - chance[v]) for v, n in counts.items() if v >> b & 1) + 0.5) / (total - secret + 1) for b in range(3)]
        for v in counts:
            yes = (secret + 0.5) * prod(hit[b] if v >> b & 1 else 1 - hit[b] for b in range(3))
            no = (total - secret + 0.5) * prod(slip[b] if v >> b & 1 else 1 - slip[b] for b in range(3))
            chance[v] = yes / (yes + no)
    return chance


def train_classifier(rows: list[tuple[int, int, int]]) -> set[tuple[int, int]]:
    """The (votes, shape) pairs that are called a secret, from how many
    candidates have each pair."""
    by_votes: dict[int, int] = defaultdict(int)
    for vote, _, n in rows:
        by_votes[vote] += n
    chance = estimate_votes(by_votes)
    secret, other = defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)
    for vote, form, n in rows:
        secret[form] += n * chance[vote]
        other[form] += n * (1 - chance[vote])
    secrets, others = sum(secret.values()), sum(other.values())
    likelier = {form: secret[form] / secrets * others / other[form] for _, form, _ in rows}
    return {(v, f) for v, f, _ in rows if chance[v] * likelier[f] > 1 - chance[v]}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, secrets): the spans (kind, start, end) of each text, those
    of the strict patterns in the order of ``BASE_KINDS``."""
    text = F.coalesce("text", F.lit(""))

    def spans(kind: str, pattern: str, check) -> Column:
        found = F.filter(places(text, pattern), lambda m: check(m["match"]))
        return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    candidates = F.transform(
        places(text, CANDIDATE),
        lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), votes(m["match"]).alias("votes"), shape(m["match"]).alias("shape")),
    )
    found = docs.select(
        "doc_id", F.concat(*[spans(*kind) for kind in BASE_KINDS]).alias("base"), candidates.alias("candidates")
    )
    found = saved(found, "personal-data")
    patterns = found.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.shape").count().collect()
    called = [vote * 100 + form for vote, form in sorted(train_classifier([tuple(r) for r in patterns]))]
    chosen = F.filter("candidates", lambda c: (c["votes"] * 100 + c["shape"]).isin(called) if called else F.lit(False))
    secrets = F.transform(chosen, lambda c: F.struct(F.lit("secret").alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return found.select("doc_id", "base", secrets.alias("secrets"))
