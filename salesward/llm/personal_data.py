"""Find personal data in texts with SQL expressions only.

Patterns propose spans, checksums (Luhn, mod 97) confirm them, and words
standing just before a span adjust its score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Countries by the length of their account numbers (IBAN).
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in ACCOUNT_LENGTHS.items())

#: Each pattern matches leftmost and longest.  A match can only begin where its
#: run of characters begins or where the last match ended, and repeated groups
#: never backtrack, so long runs take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})(?![A-Za-z0-9])",
}
#: A text without this sign of a kind is not searched for it.
_SIGNS = {"email": "@", "phone": "+"}
#: Words that make a kind likelier when they stand within 40 characters before a span.
CONTEXT = {
    "email": r"mail|contact|write",
    "ip": r"\bip\b|address|host|server",
    "card": r"card|visa|amex|credit|debit|payment",
    "phone": r"phone|call|tel|mobile|fax",
    "iban": r"iban|account|bank|transfer",
    "short_card": r"card|visa|amex|credit|debit|payment",
}
KINDS = tuple(CONTEXT)
#: Signs or spans that are handled together in long texts.
BLOCK = 512


def _placed(kind: str) -> Column:
    """Matches of a kind with their places in code points, end exclusive.

    A match stands behind its gap, and the next gap begins ``step`` signs after
    the last one.  The sums of steps are carried block by block, since every
    addition copies the list it adds to.
    """
    blocks = f"transform(sequence(0, size(steps_{kind}) div {BLOCK}), i -> slice(steps_{kind}, int(i * {BLOCK} + 1), {BLOCK}))"
    within = "aggregate(block, array(element_at(element_at(done, -1), -1)), (sums, n) -> concat(sums, array(element_at(sums, -1) + n)))"
    sums = f"aggregate({blocks}, array(array(0)), (done, block) -> concat(done, array({within})))"
    begins = f"flatten(transform({sums}, sums -> slice(sums, 1, size(sums) - 1)))"
    starts = f"zip_with({begins}, gaps_{kind}, (begin, gap) -> begin + gap)"
    spans = f"zip_with({starts}, matches_{kind}, (at, match) -> named_struct('start', at, 'end', at + length(match), 'match', match))"
    return F.expr(f"filter({spans}, span -> span.match is not null)")


def _each_start(pattern: str) -> str:
    """A pattern whose second group is a match of the given one, wherever one begins, and whose first is the text before."""
    return rf"\G([\s\S]*?)(?=({pattern}))[\s\S]"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Whether the digits of a text pass the Luhn checksum."""
    values = F.transform(F.split(F.reverse(_digits(match)), ""), lambda d, i: F.coalesce(F.try_to_number(d, F.lit("9")).cast("int"), F.lit(0)) * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def passes_mod97(match: Column) -> Column:
    """Whether an account number passes the mod-97 checksum: its first four signs moved to the end, letters read as 10 to 35."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    signs = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")

    def read(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(sign == "", rest).when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(signs, F.lit(0), read) == 1


def _confirmed(kind: str, match: Column) -> Column:
    count = F.length(_digits(match))
    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(match, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike(r"^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
        "card": count.between(16, 19) & passes_luhn(match),
        "short_card": count.between(13, 15) & passes_luhn(match),
        "phone": count.between(8, 15),
        "iban": passes_mod97(match),
    }[kind]


def find_personal_data(documents: DataFrame, least_score: float = 0.6) -> DataFrame:
    """(doc_id, found): spans of personal data in each text.

    ``found`` lists kind, start, end (code points, end exclusive) and score,
    by kind (e-mail, IP address, card of 16 to 19 digits, phone, IBAN, card of
    13 to 15 digits), then start.  A confirmed span scores 0.6 to 0.8 by kind,
    0.2 more with a fitting word close before it.  Shorter cards score 0.5,
    so they count only with such a word.  A null or empty text has no spans;
    every row is searched, and other columns are ignored.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text, none = F.col("text"), F.array().cast("array<string>")
    matches = {kind: F.regexp_extract_all(text, F.lit(_each_start(p) if kind == "iban" else p), F.lit(2 if kind == "iban" else 0)) for kind, p in PATTERNS.items()}
    matches |= {kind: F.when(F.contains(text, F.lit(sign)), matches[kind]).otherwise(none) for kind, sign in _SIGNS.items()}
    rows = rows.withColumns({f"matches_{kind}": found for kind, found in matches.items()})
    # The text before each match, from the match before or, where matches may overlap, from the sign behind its start.
    gaps = {kind: F.regexp_extract_all(text, F.lit(_each_start(p)), F.lit(1)) if kind == "iban" else F.split(text, p) for kind, p in PATTERNS.items()}
    rows = rows.withColumns({f"found_{kind}": F.when(F.size(f"matches_{kind}") > 0, found) for kind, found in gaps.items()})
    rows = rows.withColumns({f"gaps_{kind}": F.expr(f"coalesce(transform(found_{kind}, gap -> length(gap)), array())") for kind in PATTERNS})
    step = {kind: "1" if kind == "iban" else "coalesce(length(match), 0)" for kind in PATTERNS}
    rows = rows.withColumns({f"steps_{kind}": F.expr(f"zip_with(gaps_{kind}, matches_{kind}, (gap, match) -> gap + {step[kind]})") for kind in PATTERNS})
    rows = rows.withColumns({f"raw_{kind}": _placed(kind) for kind in PATTERNS})
    some = F.greatest(*[F.size(f"matches_{kind}") for kind in PATTERNS]) > 0
    rows = rows.withColumn("blocks", F.when(some, F.regexp_extract_all(text, F.lit(rf"[\s\S]{{1,{BLOCK}}}"), F.lit(0))))
    base = {"email": 0.7, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "short_card": 0.5}

    def scored(kind: str) -> Column:
        spans = F.filter(f"raw_{'card' if kind == 'short_card' else kind}", lambda s: _confirmed(kind, s["match"]))

        def score(s: Column) -> Column:
            first = F.greatest(s["start"] - 40, F.lit(0))
            block = F.floor(first / BLOCK).cast("int")
            around = F.concat(F.get("blocks", block), F.coalesce(F.get("blocks", block + 1), F.lit("")))
            near = F.lower(F.substr(around, first % BLOCK + 1, s["start"] - first)).rlike(CONTEXT[kind])
            return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), (F.lit(base[kind]) + F.when(near, 0.2).otherwise(0.0)).alias("score"))

        return F.transform(spans, score)

    found = F.filter(F.concat(*[scored(kind) for kind in KINDS]), lambda s: s["score"] >= least_score)
    return rows.select("doc_id", found.alias("found"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
