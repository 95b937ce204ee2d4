"""Personal data in texts: patterns propose, checksums confirm, context scores.

Column functions only: a text is read once per pattern, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters on either side of a span that are searched for context words.
CONTEXT = 40
CONTEXT_GAIN = 0.25
# Matches whose lengths are summed together when positions are worked out.
BLOCK = 128
# Signs of a bank account number by country, the country code included.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Each country's accounts at their own length, so that a word or number after one is not taken in."""
    countries = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size - 4}}}" for size, codes in ACCOUNT_LENGTHS.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{countries})(?![A-Za-z0-9])"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """True when a string of digits ends in its Luhn check digit."""
    def worth(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (place % 2 + 1)
        return doubled - F.when(doubled > 9, F.lit(9)).otherwise(F.lit(0))

    worths = F.transform(F.split(F.reverse(digits), ""), worth)
    return F.aggregate(worths, F.lit(0), lambda a, x: a + x) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """True when an international bank account number has valid check digits."""
    turned = F.concat(F.substring(account, 5, 64), F.left(account, F.lit(4)))

    def step(rest: Column, sign: Column) -> Column:
        return F.when(sign.between("0", "9"), rest * 10 + F.ascii(sign) - 48).otherwise(
            rest * 100 + F.ascii(sign) - 55
        ) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a cheap test that every text with a match passes; ``valid``
    confirms a match; ``base`` is the score of a confirmed match and ``context``
    the words that raise it.
    """

    name: str
    hint: Callable[[Column], Column]
    pattern: str
    valid: Callable[[Column], Column]
    base: float
    context: str


# Possessive quantifiers and look-behinds keep every pattern linear in the text:
# a run of characters is tried from its start (or the last match's end) only.
KINDS = (
    Kind(
        "email", lambda t: t.contains("@"),
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True), 0.75, r"(?i)e-?mail|contact|write to|correo|courriel|kontakt",
    ),
    Kind(
        "ip", lambda t: t.rlike(r"[0-9]\.[0-9]"),
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: m.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
        0.5, r"(?i)\bip\b|address|server|host|login|adresse|direcci",
    ),
    Kind(
        "card", lambda t: t.rlike("[0-9]"),
        r"[0-9]++(?:[\x20-][0-9]++)*+",
        lambda m: F.length(_digits(m)).between(13, 19) & passes_luhn(_digits(m)),
        0.75, r"(?i)card|visa|credit|debit|payment|tarjeta|carte|karte",
    ),
    Kind(
        "phone", lambda t: t.rlike(r"\+[0-9]"),
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(9, 15),
        0.5, r"(?i)phone|call|mobile|\btel|fax|m[oó]vil|t[eé]l[eé]",
    ),
    Kind(
        "iban", lambda t: t.rlike("[A-Z]{2}[0-9]{2}"),
        _account_pattern(),
        lambda m: passes_mod_97(F.replace(m, F.lit(" "), F.lit(""))),
        0.75, r"(?i)iban|account|bank|konto|compte|cuenta",
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")

SPANS = "array<struct<start:int,end:int,score:double>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _total(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0), lambda a, x: a + x)


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed matches of one kind: start and end in code points (end exclusive), and score.

    The texts between matches give the positions: a match starts after all
    matches and gaps before it. Lengths are summed by blocks, so a text with
    many matches stays cheap.
    """

    def located(parts: Column) -> Column:
        gaps, found = parts["gaps"], parts["found"]
        steps = F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.length(m))
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(found) - 1) / BLOCK).cast("int")),
            lambda b: F.slice(parts["found"], b * BLOCK + 1, F.lit(BLOCK)),
        )

        def place(known: Column) -> Column:
            sums = known["sums"]

            def block(members: Column, b: Column) -> Column:
                before = _total(F.slice(sums, F.lit(1), b))
                own = F.slice(known["steps"], b * BLOCK + 1, F.lit(BLOCK))
                return _with(F.struct(before.alias("before"), own.alias("own")), lambda k: F.transform(members, lambda m, i: _with(
                    k["before"] + _total(F.slice(k["own"], F.lit(1), i + 1)),
                    lambda end: F.struct(
                        (end - F.length(m)).alias("start"), end.alias("end"),
                        F.when(kind.valid(m), F.lit(kind.base) + F.when(F.concat(
                            F.right(F.get(gaps, b * BLOCK + i), F.lit(CONTEXT)), F.lit(" "), F.left(F.get(gaps, b * BLOCK + i + 1), F.lit(CONTEXT))
                        ).rlike(kind.context), F.lit(CONTEXT_GAIN)).otherwise(F.lit(0.0))).alias("score"),
                    ),
                )))

            return F.filter(F.flatten(F.transform(known["blocks"], block)), lambda s: s["score"].isNotNull())

        return _with(F.struct(steps.alias("steps"), blocks.alias("blocks")), lambda k: _with(F.struct(
            k["steps"].alias("steps"), k["blocks"].alias("blocks"),
            F.transform(k["blocks"], lambda m, b: _total(F.slice(k["steps"], b * BLOCK + 1, F.lit(BLOCK)))).alias("sums"),
        ), place))

    pattern = F.lit(kind.pattern)
    parts = F.struct(F.split(text, kind.pattern, -1).alias("gaps"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))
    spans = _with(parts, lambda p: F.when(F.size(p["found"]) > 0, located(p)))
    return F.coalesce(F.when(kind.hint(text), spans), F.array()).cast(SPANS)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and, per kind, an array of scored spans, for every row.

    Emails, IP addresses (parts up to 255), payment cards (13 to 19 digits,
    Luhn), phone numbers (9 to 15 digits) and bank accounts (mod 97). NULL and
    empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", *[spans_of(text, k).alias(k.name) for k in KINDS])


def _listed(kinds: tuple[str, ...]) -> Column:
    def written(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    return F.array_join(F.concat(*map(written, kinds)), ",")


def _supported(kind: Kind) -> Column:
    return F.size(F.filter(kind.name, lambda s: s["score"] > kind.base))


def personal_data_digest(documents: DataFrame) -> DataFrame:
    """Counts, a digest and the list of the spans that ``find_personal_data`` finds.

    Spans are written ``kind:start:end``, by kind and then start. ``likely`` counts
    those that context words support.
    """
    names = tuple(k.name for k in KINDS)
    supported = sum(map(_supported, KINDS), F.lit(0))
    return find_personal_data(documents).select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_listed(BASE_KINDS), 256).alias("base_sha256"), _listed(names).alias("spans"),
        supported.cast("long").alias("likely"),
    )
