"""Format-preserving pseudonyms of personal data by a keyed Feistel network.

Phone, card and social security numbers, IP addresses, dates and the names in
e-mail addresses are validated, then permuted within their own format: a card
number becomes another valid card number, a date another date. Equal values get
equal pseudonyms everywhere, so they stay linked across documents, and whoever
holds the key can turn them back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planmetrics.llm.mapping import kept_beside
from planmetrics.llm.text_pieces import replaced

ROUNDS = 8
EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
PHONE = r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
CARD = r"[0-9](?:[ -]?[0-9]){12,18}"
SOCIAL = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
ADDRESS = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
PERSONAL = rf"(?<![A-Za-z0-9])(?:{EMAIL}|{PHONE}|{DATE}|{SOCIAL}|{ADDRESS}|{CARD})(?![A-Za-z0-9])"
# Dates of four centuries; their number of days is 189 * 773.
FIRST_DAY, DAY_RADICES = "1800-01-01", (189, 773)


def permuted(values: Column, radices: Column, key: str, kind: str, back: bool = False) -> Column:
    """Permute numbers, each below its radix: elements at even and odd places take turns in being shifted.

    A shift depends on the key and on all elements at the other places, so the
    same rounds backwards undo it. A single element is shifted by the key alone.
    """

    def turn(v: Column, step: Column) -> Column:
        others = F.array_join(F.filter(v, lambda _, j: j % 2 != step % 2), ",")

        def shift(x: Column, i: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step, i, F.size(v), others), 256)
            by = F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
            return F.when(i % 2 == step % 2, F.pmod(x - by if back else x + by, F.element_at(radices, i + 1))).otherwise(x)

        return F.transform(v, shift)

    steps = F.array(*[F.lit(i) for i in (reversed(range(ROUNDS)) if back else range(ROUNDS))])
    return F.aggregate(steps, values, turn)


def _characters(text: Column, free: Column, key: str, kind: str, back: bool) -> Column:
    """``text`` with its digits and letters permuted within their class where ``free`` (of the place) is true."""
    symbols = F.filter(F.split(text, ""), lambda c: c != "")
    first = lambda c: F.when(c.rlike("[0-9]"), 48).when(c.rlike("[a-z]"), 97).when(c.rlike("[A-Z]"), 65)
    radix = lambda c: F.when(c.rlike("[0-9]"), 10).when(c.rlike("[A-Za-z]"), 26).otherwise(1).cast("long")
    able = lambda c, i: F.when(free(i), radix(c)).otherwise(1).cast("long")
    # Fixed characters are part of what the shifts depend on only through their places.
    values = F.transform(symbols, lambda c, i: F.when(able(c, i) > 1, F.ascii(c) - first(c)).otherwise(0).cast("long"))
    new = permuted(values, F.transform(symbols, able), key, kind, back)
    return F.array_join(F.zip_with(symbols, F.arrays_zip(new.alias("v"), F.transform(symbols, able).alias("r")),
                                   lambda c, x: F.when(x["r"] > 1, F.char(x["v"] + first(c))).otherwise(c)), "")


def _spread(text: Column, digits: Column) -> Column:
    """``digits`` in the places of the digits of ``text``."""
    done = F.aggregate(
        F.filter(F.split(text, ""), lambda c: c != ""),
        F.struct(F.lit(1).alias("at"), F.lit("").alias("out")),
        lambda a, c: F.struct(
            (a["at"] + c.rlike("[0-9]").cast("int")).alias("at"),
            F.concat(a["out"], F.when(c.rlike("[0-9]"), F.substr(digits, a["at"], F.lit(1))).otherwise(c)).alias("out"),
        ),
    )
    return done["out"]


def pseudonym(match: Column, key: str, back: bool = False) -> Column:
    """The pseudonym of one match of PERSONAL, or the value behind it (``back``); invalid numbers and dates stay."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    n = F.length(digits)
    always = lambda i: F.lit(True)
    name = F.substring_index(match, "@", 1)
    email = F.concat(_characters(name, always, key, "email", back), F.substr(match, F.length(name) + 1))

    # The ten digits after the country code; the first of the area and exchange codes stays within 0 to 1 or 2 to 9.
    national = F.transform(F.split(F.substr(digits, n - 9), ""), lambda d: F.coalesce(F.try_to_number(d, F.lit("9")), F.lit(0)).cast("long"))
    leads = lambda i: i.isin(0, 3)
    offsets = F.transform(national, lambda d, i: F.when(leads(i) & (d > 1), 2).otherwise(0).cast("long"))
    radices = F.transform(national, lambda d, i: F.when(~leads(i), 10).when(d > 1, 8).otherwise(2).cast("long"))
    local = permuted(F.zip_with(national, offsets, lambda d, o: d - o), radices, key, "phone", back)
    phone = _spread(match, F.concat(F.substr(digits, F.lit(1), n - 10), F.array_join(F.zip_with(local, offsets, lambda d, o: d + o), "")))

    # The issuer's digit stays, and the check digit is found anew.
    body = _characters(F.substr(digits, F.lit(1), n - 1), lambda i: i > 0, key, "card", back)
    check = F.filter(F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: F.call_function("luhn_check", F.concat(body, d)))[0]
    card = _spread(match, F.concat(body, check))

    # A number written with leading zeros stays among those written so.
    written = F.split(match, r"\.")
    padded = lambda o: (F.length(o) > 1) & o.startswith("0")
    octets = F.transform(written, lambda o: F.expr("0") + o.try_cast("long"))
    limits = F.transform(written, lambda o: F.when(padded(o), F.pow(F.lit(10), F.length(o) - 1)).otherwise(256).cast("long"))
    moved = permuted(octets, limits, key, "address", back)
    address = F.array_join(F.zip_with(written, moved, lambda o, v: F.when(padded(o), F.lpad(v.cast("string"), F.length(o), F.lit("0"))).otherwise(v.cast("string"))), ".")

    day = F.datediff(F.try_to_date(match, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date")).cast("long")
    radices = F.array(*[F.lit(r).cast("long") for r in DAY_RADICES])
    moved = permuted(F.array(F.floor(day / DAY_RADICES[1]), day % DAY_RADICES[1]), radices, key, "date", back)
    date = F.date_add(F.lit(FIRST_DAY).cast("date"), (moved[0] * DAY_RADICES[1] + moved[1]).cast("int")).cast("string")

    whole = lambda pattern: match.rlike(f"^(?:{pattern})$")
    return (
        F.when(F.contains(match, F.lit("@")), email)
        .when(whole(PHONE), phone)
        .when(whole(DATE), F.when(day.between(0, DAY_RADICES[0] * DAY_RADICES[1] - 1), date).otherwise(match))
        .when(whole(SOCIAL), _characters(match, always, key, "social", back))
        .when(whole(ADDRESS), F.when(F.forall(octets, lambda o: o < 256), address).otherwise(match))
        .when(F.call_function("luhn_check", digits), card)
        .otherwise(match)
    )


def pseudonymised(docs: DataFrame, key: str, keep: list[str | Column], back: bool = False) -> DataFrame:
    """The columns ``keep`` with ``text``, its personal data replaced, and ``n_personal``, the number of places found.

    A null text stays null, with 0 places; very long ones are read whole. Kept
    columns named like the new ones give way to them. ``back`` restores pseudonymised texts made with the same ``key``.
    """
    keep = kept_beside(docs, keep, ["text", "n_personal"])
    new = replaced(F.col("text"), PERSONAL, lambda m: pseudonym(m, key, back))
    return docs.select(*keep, new.alias("_new")).select("*", "_new.text", F.coalesce("_new.n", F.lit(0)).alias("n_personal")).drop("_new")
