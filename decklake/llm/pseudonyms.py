"""Format-preserving pseudonyms for personal data, by keyed Feistel permutations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# What counts as personal data. Earlier kinds win where two could match.
KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|(?i:(?<=\b(?:password|passwd|secret|token|api_key)\s{0,2}[=:]\s{0,2}[\"']?)[\w-]{8,})",
    "address": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\w]|\.\d)",
    "date": r"(?<![\w-])\d{4}-\d\d-\d\d(?:(?![\w-])|(?=T\d\d:\d\d))|(?<![\w.])\d\d\.\d\d\.\d{4}(?!\w)|(?<![\w/])\d\d/\d\d/\d{4}(?![\w/])",
    "phone": r"(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)"
             r"|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\w)|(?<![\w-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])",
    "id_number": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
}
# A card number at the start or end of a run of digits that also holds a date or a security code.
_CARD_PART = r"^(?:\d{4}(?:[ -]\d{4}){3}|\d{13,19})(?=[ -])|(?<=[ -])(?:\d{4}(?:[ -]\d{4}){3}|\d{13,19})$"
_CLASSES = ("0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_HEX_CLASSES = ("0123456789", "abcdef")
# 1800-01-01 to 2199-12-31 has 189 x 773 days.
_DAY_HALVES = (189, 773)


def _shift(text: Column, stream: Column, classes: tuple[str, ...]) -> Column:
    """Move each letter or digit on within its own class by the next byte of the hex ``stream``."""
    def move(c: Column, i: Column) -> Column:
        by = F.conv(F.substring(stream, (i % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        out = c
        for letters in classes:
            place = F.instr(F.lit(letters), c)
            out = F.when(place > 0, F.substring(F.lit(letters), (place - 1 + by) % len(letters) + 1, F.lit(1))).otherwise(out)
        return out

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0)), move), "")


def _stream(key: str, step: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), half.cast("string")), 256)


def permute_text(text: Column, key: str, classes: tuple[str, ...] = _CLASSES) -> Column:
    """Permute the letters and digits of a value, each place keeping its class, with a Feistel network."""
    half = F.ceil(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    turned = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, step: F.struct(
        s["b"].alias("a"), _shift(s["a"], _stream(key, step, s["b"]), classes).alias("b")))
    return F.concat(turned["a"], turned["b"])


def permute_number(number: Column, sizes: tuple[int, int], key: str) -> Column:
    """Permute 0 .. sizes[0] * sizes[1] - 1 with a Feistel network over its two mixed-radix digits."""
    a, b = sizes
    start = F.struct(F.floor(number / b).cast("long").alias("a"), (number % b).cast("long").alias("b"))

    def step(s: Column, n: Column) -> Column:
        def drawn(half: Column) -> Column:
            return F.conv(F.substring(_stream(key, n, half), 1, 12), 16, 10).cast("long")

        return F.struct(F.when(n % 2 == 0, (s["a"] + drawn(s["b"])) % a).otherwise(s["a"]).alias("a"),
                        F.when(n % 2 == 1, (s["b"] + drawn(s["a"])) % b).otherwise(s["b"]).alias("b"))

    turned = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)
    return turned["a"] * b + turned["b"]


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string that a check digit is still to follow."""
    places = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit(r"\d"), F.lit(0)),
                         lambda d, i: d.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    return F.aggregate(places, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d))


def _with_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order by ``digits``, everything between them kept."""
    def place(c: Column, i: Column) -> Column:
        nth = F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"\D", ""))
        return F.when(c.rlike(r"\d"), F.substring(digits, nth, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), place), "")


def _card(value: Column, key: str) -> Column:
    """A number with a valid check digit becomes another such number, the same one in any notation; null for any other."""
    number = F.regexp_replace(value, r"\D", "")
    size = F.length(number)
    body, last = F.substring(number, F.lit(1), size - 1), F.substring(number, size, F.lit(1))

    def check(digits: Column) -> Column:
        return ((10 - _luhn_sum(digits) % 10) % 10).cast("string")

    moved = F.transform(F.array(permute_text(body, key)), lambda m: F.concat(m, check(m)))
    return F.when(check(body) == last, F.element_at(F.transform(moved, lambda m: _with_digits(value, m)), 1))


def _card_beside_others(value: Column, key: str) -> Column:
    """The card number in a run of digits replaced, its neighbours kept; null if there is none."""
    part = F.regexp_extract(value, _CARD_PART, 0)
    start = F.instr(value, part)
    return F.concat(F.substring(value, F.lit(1), start - 1), _card(part, key), F.substring(value, start + F.length(part), F.length(value)))


def _date(value: Column, key: str) -> Column:
    """A calendar date of the years 1800 to 2199 becomes another one, written the same way; null for any other."""
    first = F.unix_date(F.to_date(F.lit("1800-01-01")))
    out = F.lit(None).cast("string")
    for shape, form in ((r"^\d{4}-", "yyyy-MM-dd"), (r"\.", "dd.MM.yyyy"), ("/", "MM/dd/yyyy"), ("/", "dd/MM/yyyy")):
        day = F.unix_date(F.try_to_timestamp(value, F.lit(form)).cast("date")) - first
        moved = F.date_format(F.date_from_unix_date((permute_number(day, _DAY_HALVES, key) + first).cast("int")), form)
        out = F.coalesce(out, F.when(value.rlike(shape) & day.between(0, 146_096), moved))
    return out


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda total, o: total * 256 + o)
    moved = permute_number(number, (65_536, 65_536), key)
    return F.concat_ws(".", *(F.floor(moved / 256 ** k).cast("long").bitwiseAND(F.lit(255)).cast("string") for k in (3, 2, 1, 0)))


def _pseudonym(value: Column, key: str) -> Column:
    def whole(kind: str) -> Column:
        return value.rlike(f"^(?:{KINDS[kind]})$")

    name = F.substring_index(value, "@", 1)
    country = F.regexp_extract(value, r"^(?:\+\d{1,3}(?=[ .(-]))?", 0)
    return (F.when(value.contains("@"), F.concat(permute_text(name, key), F.substring(value, F.length(name) + 1, F.length(value))))
            .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), permute_text(F.substring(value, F.lit(5), F.length(value)), key)))
            .when(whole("address"), _address(value, key))
            .when(whole("date"), F.coalesce(_date(value, key), value))
            .when(whole("card"), F.coalesce(_card(value, key), _card_beside_others(value, key), value))
            .when(value.rlike("^[0-9a-f]{8,}$"), permute_text(value, key, _HEX_CLASSES))
            .otherwise(F.concat(country, permute_text(F.substring(value, F.length(country) + 1, F.length(value)), key))))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` by pseudonyms of the same format.

    Adds ``n_replaced`` (values that changed). E-mail names, phone numbers, IP
    addresses, identity and card numbers, dates and access secrets are each
    permuted under ``key`` among the values of their own format, so equal values
    stay equal in every document and different ones stay different. Card numbers
    keep a valid check digit and get one pseudonym in any notation, and dates stay real dates; a number that fails the
    check, or no such day, is not personal data and stays as it is. Null texts
    stay null with 0 replaced; all other columns and all rows stay. Keep ``key``
    secret: who has it can undo the permutation.
    """
    pattern = "|".join(KINDS.values())
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    changed = F.transform(found, lambda v: _pseudonym(v, key))
    gaps = F.split("text", pattern, -1)
    texts = F.element_at(F.transform(F.array(F.struct(found.alias("old"), changed.alias("new"), gaps.alias("gaps"))), lambda s: F.struct(
        F.array_join(F.transform(s["gaps"], lambda gap, i: F.concat(gap, F.coalesce(F.get(s["new"], i), F.lit("")))), "").alias("text"),
        F.size(F.filter(F.zip_with(s["old"], s["new"], lambda a, b: a != b), lambda c: c)).alias("n"))), 1)
    # Every kind has a digit or an @; most documents have neither and are done.
    made = F.when(F.col("text").rlike("[0-9@]|(?i:passw|secret|token|api_key)"), texts)
    return (docs.withColumn("_made", made)
            .withColumn("text", F.coalesce("_made.text", "text"))
            .withColumn("n_replaced", F.coalesce("_made.n", F.lit(0))).drop("_made"))
