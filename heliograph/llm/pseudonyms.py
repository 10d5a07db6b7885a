"""Pseudonyms for personal data that keep the data's format.

Payment card numbers, phone numbers, IPv4 addresses and dates are found by pattern and
validated; their value is permuted by a keyed Feistel network over exactly the values of
that format. So a pseudonym is itself a valid value, different values never meet, and one
value has the same pseudonym in every document. Mail addresses and credentials, which have
no such range, get a keyed digest in their place. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliograph.llm.graph import bound
from heliograph.sources.tables import table_path

ROUNDS = 8
# Session setting that holds the secret key; the default only serves trials.
KEY_SETTING, TRIAL_KEY = "spark.heliograph.pseudonymKey", "trial key"

# The domain is one run of characters: a repeated group would overflow the stack on long ones.
MAIL = r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{N}_.%+-]++@[\p{L}\p{N}-][\p{L}\p{N}.-]*\.[\p{L}]{2,}"
CREDENTIAL = r"(?<!\w)(?:AKIA[0-9A-Z]{16}(?!\w)|(?i:password|passwd|secret|token|api_?key)\s{0,3}[=:]\s{0,3}[\"']?[\w+/.-]{12,}+[\"']?)"
DATE = r"(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d?/\d\d?/\d{4})(?![\w-])"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\w|\.\d)"
# A run of numbers that may hold card numbers. It ends before a date, an address, a phone number
# with hyphens, a decimal number or a long number, which are found on their own.
US_PHONE = r"\d{3}-\d{3}-\d{4}(?![\w-])"
CARD = (
    rf"(?<!\w)(?!{US_PHONE})(?=\d(?:[ -]?\d){{12}})\d++(?!\w)"
    rf"(?:[ -](?!{US_PHONE}|\d{{4}}-\d\d-\d\d(?![\w-])|\d{{1,3}}\.\d|\d\d/\d\d/|\d{{13}})\d++(?!\w))*+"
)
# How card numbers are grouped, and by how many groups.
CARD_FORM = r"^(?:\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3})?|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19})[ -]?$"
CARD_GROUPS = (5, 4, 3, 1)
# With a country code, any grouping of 8 to 15 digits, but never the start of a card number or date after it.
NEXT_VALUE = r"(?:\d{4}[ -]){3}\d{4}|\d{4}[ -]\d{6}[ -]\d|\d{13}|\d{4}-\d\d-\d\d"
INTERNATIONAL = rf"\+1[ .-]?(?:\(\d{{3}}\)|\d{{3}})[ .-]?\d{{3}}[ .-]?\d{{4}}(?!\w)|\+[1-9](?:(?:[ .()/-]{{1,3}}(?!{NEXT_VALUE}))?\d){{7,14}}"
# Without one, the groupings usual in English, French, German and Spanish.
NATIONAL = "|".join((
    r"(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{3,4}",
    r"(?<!\d[.,-])0[1-9](?:[ .-]\d\d){4}",
    r"(?<!\d[.,-])(?:\(0[1-9]\d{1,4}\) ?|0[1-9]\d{1,4}[ /-])(?:\d{5,8}|\d{3,4}[ -]\d{3,4}|\d{2,4}(?:[ -]\d{2,4}){2,3})",
    r"(?<!\d[.,-])(?:[6-9]\d\d(?:[ .-]\d\d){3}|[89]\d[ .-]\d{3}(?:[ .-]\d\d){2})",
))
PHONE = rf"(?<![\w+])(?:{INTERNATIONAL}|{NATIONAL})(?!\w)"
CALLING_CODE = r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|\(?0)"
ANY = "|".join((MAIL, CREDENTIAL, DATE, ADDRESS, CARD, PHONE))
DATE_FORMATS = {r"^\d{4}-": "yyyy-MM-dd", r"^\d\d\.": "dd.MM.yyyy", r"^\d\d/": "MM/dd/yyyy", r"^(?:\d|\d\d/\d)/": "M/d/yyyy", r"^\d{4}/": "yyyy/MM/dd"}


def _keyed(key: str, *values: Column) -> Column:
    """A keyed digest as hexadecimal text."""
    return F.sha2(F.concat_ws("|", F.lit(key), *[v.cast("string") for v in values], F.lit(key)), 256)


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """Permute the pairs of numbers below ``left_size`` and ``right_size``: a struct of ``l`` and ``r``."""

    def mixed(one: Column, other: Column, size: Column, step: Column) -> Column:
        digest = F.conv(F.substring(_keyed(key, F.lit(kind), left_size, right_size, step, other), 1, 15), 16, 10).cast("long")
        return F.pmod(one + F.pmod(digest, size), size)

    def round_(s: Column, step: Column) -> Column:
        even = step % 2 == 0
        return F.struct(
            F.when(even, mixed(s["l"], s["r"], left_size, step)).otherwise(s["l"]).alias("l"),
            F.when(even, s["r"]).otherwise(mixed(s["r"], s["l"], right_size, step)).alias("r"),
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, round_)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another text of as many digits (2 to 36), one for one."""

    def swapped(d: Column) -> Column:
        half = F.floor(F.length(d) / 2).cast("int")
        rest = F.length(d) - half
        size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
        pair = feistel(F.substr(d, F.lit(1), half), F.substr(d, half + 1), size(half), size(rest), key, kind)
        return bound(pair, lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), rest, "0")))

    return bound(digits, swapped)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refilled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order, everything else in place."""
    place = lambda s, c: F.when(c.rlike("[0-9]"), F.struct(F.concat(s["t"], F.substr(digits, s["n"] + 1, F.lit(1))).alias("t"), (s["n"] + 1).alias("n"))).otherwise(
        F.struct(F.concat(s["t"], c).alias("t"), s["n"].alias("n"))
    )
    return F.aggregate(F.split(shape, ""), F.struct(F.lit("").alias("t"), F.lit(0).alias("n")), place, lambda s: s["t"])


def card(value: Column, key: str) -> Column:
    """The first digit stays, the last is the check digit of the new number."""

    def renumbered(d: Column) -> Column:
        body = F.concat(F.substr(d, F.lit(1), F.lit(1)), permuted_digits(F.substr(d, F.lit(2), F.length(d) - 2), key, "card"))
        return bound(body, lambda b: F.concat(b, F.filter(F.sequence(F.lit(0), F.lit(9)), lambda c: F.call_function("luhn_check", F.concat(b, c.cast("string"))))[0].cast("string")))

    return _refilled(value, bound(_digits(value), renumbered))


def cards_within(value: Column, key: str) -> Column:
    """A run of numbers with the card numbers in it replaced; NULL if it holds none."""

    def replaced(groups: Column) -> Column:
        text = lambda start, size: F.array_join(F.slice(groups, start, size), "")

        def step(s: Column, at: Column) -> Column:
            sizes = F.array(*[F.lit(n) for n in CARD_GROUPS])
            here = F.transform(sizes, lambda n: F.struct(n.alias("n"), text(at, n).alias("t")))
            valid = F.filter(here, lambda c: c["t"].rlike(CARD_FORM) & F.call_function("luhn_check", _digits(c["t"])))
            found = lambda c: F.when(c.isNotNull(), F.struct((at + c["n"]).alias("next"), F.concat(s["out"], text(s["next"], at - s["next"]), card(c["t"], key)).alias("out"))).otherwise(s)
            return F.when(at < s["next"], s).otherwise(bound(F.get(valid, F.lit(0)), found))

        start = F.struct(F.lit(1).alias("next"), F.lit("").alias("out"))
        return F.aggregate(F.sequence(F.lit(1), F.size(groups)), start, step, lambda s: F.when(s["out"] != "", F.concat(s["out"], text(s["next"], F.size(groups)))))

    return bound(F.regexp_extract_all(value, F.lit(r"\d+[ -]?"), F.lit(0)), replaced)


def phone(value: Column, key: str) -> Column:
    """A country code or leading zero stays; the digits after it are permuted."""
    code = F.regexp_extract(value, CALLING_CODE, 0)
    rest = F.substr(value, F.length(code) + 1)
    return F.concat(code, _refilled(rest, permuted_digits(_digits(rest), key, "phone")))


def address(value: Column, key: str) -> Column:
    """Another IPv4 address."""
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    size = F.lit(1 << 16)
    pair = bound(part, lambda p: feistel(p[0] * 256 + p[1], p[2] * 256 + p[3], size, size, key, "address"))
    return bound(pair, lambda p: F.concat_ws(".", *[F.floor(p[x] / 256).cast("string") if high else (p[x] % 256).cast("string") for x in "lr" for high in (True, False)]))


def date(value: Column, key: str) -> Column:
    """Another day of the same 65,536-day era, in the same notation; NULL if there is no such day."""
    out = F.lit(None).cast("string")
    start, size = F.lit("1900-01-01").cast("date"), F.lit(256)
    for shape, notation in DATE_FORMATS.items():
        day = F.datediff(F.try_to_timestamp(value, F.lit(notation)).cast("date"), start)

        def moved(n: Column) -> Column:
            place = F.pmod(n, F.lit(1 << 16))
            pair = feistel(F.floor(place / 256), place % 256, size, size, key, "date")
            return F.date_add(start, (n - place + bound(pair, lambda p: p["l"] * 256 + p["r"])).cast("int"))

        out = F.when(value.rlike(shape), F.date_format(bound(day, moved), notation)).otherwise(out)
    return out


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that fails its validation stays as it is."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    kept = F.regexp_extract(value, r"^(?:AKIA|[^=:]*[=:]\s*[\"']?)", 0)
    secret = F.regexp_replace(F.substr(value, F.length(kept) + 1), "[\"']$", "")
    closing = F.regexp_extract(value, "[\"']$", 0)
    digest = _keyed(key, F.lit("credential"), secret)
    hidden = F.concat(kept, F.substr(F.when(kept == "AKIA", F.upper(digest)).otherwise(digest), F.lit(1), F.length(secret)), closing)
    return F.coalesce(
        F.when(whole(MAIL), F.concat(F.lit("user-"), F.substring(_keyed(key, F.lit("mail"), F.lower(value)), 1, 16), F.lit("@mail.invalid")))
        .when(whole(CREDENTIAL), hidden)
        .when(whole(DATE), date(value, key))
        .when(whole(ADDRESS), address(value, key)),
        F.when(whole(CARD), cards_within(value, key)),
        F.when(whole(CARD) & F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value)), card(value, key)),
        F.when(whole(PHONE), phone(value, key)),
        value,
    )


def pseudonymized(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in whole texts; returns ``doc_id``, ``text`` and ``n_replaced`` per row.

    A NULL text stays NULL with nothing replaced, an empty one stays empty; repeated rows give
    repeated results; an empty table gives no rows; other columns are ignored.
    """
    found = bound(F.regexp_extract_all("text", F.lit(ANY), 0), lambda values: F.transform(values, lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new"))))
    # Most texts hold neither a digit nor an address and need no search.
    likely = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("found", F.when(F.col("text").rlike("[0-9@=:]"), found))
    between = F.split("text", ANY, -1)
    joined = F.array_join(F.flatten(F.zip_with(between, F.concat("found.new", F.array(F.lit(""))), lambda a, b: F.array(a, b))), "")
    changed = F.coalesce(F.size(F.filter("found", lambda f: f["old"] != f["new"])), F.lit(0))
    return likely.select("doc_id", F.when(F.size("found") > 0, joined).otherwise(F.col("text")).alias("text"), F.greatest(changed, F.lit(0)).cast("long").alias("n_replaced"))


def private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` with pseudonyms, under the session's key."""
    return pseudonymized(spark.read.parquet(table_path(source_dir, "documents")), spark.conf.get(KEY_SETTING, TRIAL_KEY))
