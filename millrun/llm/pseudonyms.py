"""Format-preserving pseudonyms for personal data in texts.

Card numbers, telephone numbers, social security numbers, IPv4 addresses and
dates are validated, turned into their place among all valid values of the
format, permuted by a keyed Feistel network and written back in the same format
(Luhn digits are computed anew).  The permutation depends on the key and kind
only, so equal values get equal pseudonyms in every document and different
values stay different.  E-mail addresses, whose number is not bounded, get an
address made from a keyed digest.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A host has 127 labels at most; without that limit one long text of labels would exhaust the stack of the matcher.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,125}\.[A-Za-z]{2,}"
CARD = r"\d(?:[ -]?\d){12,18}"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
# Any other number with a country code: 8 to 15 digits in all, grouped as the country does.
ABROAD = r"\+\d(?:[ .()/-]{0,2}\d){7,14}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
ISO_DAY = r"\d{4}-\d{2}-\d{2}"
DAY = r"\d{2}/\d{2}/\d{4}"
# Something private starts with a digit, a plus, an opening bracket or an e-mail's name, and touches no other digit.
PRIVATE = (rf"(?<![\w.+-]){EMAIL}|(?<![\w.])(?:{ISO_DAY}|{DAY}|{SOCIAL}|{ADDRESS})(?![\w-]|\.\d)"
           rf"|(?<![\w.+-])(?:{PHONE}|{ABROAD}|{CARD})(?![\w-]|\.\d)")
FIRST_DAY, DAYS = "1900-01-01", 73_049  # up to 2099-12-31


def _keyed(key: Column | str, kind: str) -> Column:
    return F.concat(F.lit(key) if isinstance(key, str) else key, F.lit(f":{kind}"))


def feistel(value: Column, size: Column, key: Column | str, kind: str, rounds: int = 6) -> Column:
    """A keyed permutation of 0 .. ``size`` - 1, by walking a slightly larger square until a value falls inside."""
    side = F.ceil(F.sqrt(size.cast("double"))).cast("long")

    def turn(halves, k):
        mixed = F.conv(F.substring(F.sha2(F.concat_ws(":", _keyed(key, kind), k, halves.right), 256), 1, 12), 16, 10)
        return F.struct(halves.right.alias("left"), F.pmod(halves.left + mixed.cast("long"), side).alias("right"))

    def once(x):
        start = F.struct(F.floor(x / side).cast("long").alias("left"), F.pmod(x, side).alias("right"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, turn, lambda h: h.left * side + h.right)

    return F.aggregate(F.sequence(F.lit(1), F.lit(12)), once(value), lambda x, _: F.when(x < size, x).otherwise(once(x)))


def luhn_digit(payload: Column) -> Column:
    """The digit that completes a string of digits to a valid card number."""
    digits = F.reverse(F.split(payload, ""))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    return F.pmod(-total, F.lit(10)).cast("string")


def _refilled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""
    step = lambda s, c: F.when(c.rlike("[0-9]"), F.struct(
        F.concat(s.text, F.substring(digits, s.used + 1, F.lit(1))).alias("text"), (s.used + 1).alias("used"))).otherwise(
        F.struct(F.concat(s.text, c).alias("text"), s.used.alias("used")))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
    return F.aggregate(F.split(shape, ""), start, step, lambda s: s.text)


def _whole(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def pseudonym(value: Column, key: Column | str) -> Column:
    """The pseudonym of one match of :data:`PRIVATE`; a value that is not valid in its format stays as it is."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)

    payload = F.substring(digits, F.lit(1), n - 1)
    span = F.pow(F.lit(10.0), F.least(n - 1, F.lit(9))).cast("long")
    # Long numbers keep their first digits, the issuer's; nine before the check digit are permuted.
    head = F.substring(payload, F.lit(1), n - 1 - 9)
    tail = F.lpad(feistel(F.substring(payload, n - 9, F.lit(9)).cast("long"), span, key, "card").cast("string"), 9, "0")
    card = F.concat(head, tail)
    card = F.when(luhn_digit(payload) == F.substring(digits, n, F.lit(1)),
                  _refilled(value, F.concat(card, luhn_digit(card)))).otherwise(value)

    # Ten national digits after the country code; any of them can be in use somewhere.
    moved = feistel(F.right(digits, F.lit(10)).cast("long"), F.lit(10**10), key, "phone")
    phone = _refilled(value, F.concat(F.substring(digits, F.lit(1), n - 10), F.lpad(moved.cast("string"), 10, "0")))

    # Elsewhere, all but the first three digits, which hold the country code.
    moved = feistel(F.substring(digits, F.lit(4), n).cast("long"), F.pow(F.lit(10.0), n - 3).cast("long"), key, "abroad")
    abroad = _refilled(value, F.concat(F.substring(digits, 1, 3), F.lpad(moved.cast("string"), n - 3, F.lit("0"))))

    area, group, serial = (F.substring(digits, a, b).cast("long") for a, b in ((1, 3), (4, 2), (6, 4)))
    moved = feistel(((area - 1) * 99 + group - 1) * 9_999 + serial - 1, F.lit(899 * 99 * 9_999), key, "social")
    new = F.concat(F.lpad((F.floor(moved / (99 * 9_999)) + 1).cast("string"), 3, "0"),
                   F.lpad((F.pmod(F.floor(moved / 9_999), F.lit(99)) + 1).cast("string"), 2, "0"),
                   F.lpad((F.pmod(moved, F.lit(9_999)) + 1).cast("string"), 4, "0"))
    social = F.when(area.between(1, 899) & (group > 0) & (serial > 0), _refilled(value, new)).otherwise(value)

    octets = F.split(value, r"\.")
    place = F.aggregate(octets, F.lit(0).cast("long"), lambda s, o: s * 256 + o.cast("long"))
    moved = feistel(place, F.lit(1 << 32), key, "address")
    new = F.concat_ws(".", *[F.pmod(F.shiftright(moved, k), F.lit(256)).cast("string") for k in (24, 16, 8, 0)])
    address = F.when(F.forall(octets, lambda o: o.cast("int") < 256), new).otherwise(value)

    def day(form):
        place = F.date_diff(F.try_to_date(value, form), F.lit(FIRST_DAY).cast("date")).cast("long")
        moved = F.date_add(F.lit(FIRST_DAY).cast("date"), feistel(place, F.lit(DAYS), key, "day").cast("int"))
        return F.when(place.between(0, DAYS - 1), F.date_format(moved, form)).otherwise(value)

    email = F.concat(F.substring(F.sha2(F.concat(_keyed(key, "email:"), F.lower(value)), 256), 1, 16),
                     F.lit("@example.invalid"))
    return (
        F.when(F.contains(value, F.lit("@")), email)
        .when(value.rlike(_whole(ISO_DAY)), day("yyyy-MM-dd"))
        .when(value.rlike(_whole(DAY)), day("dd/MM/yyyy"))
        .when(value.rlike(_whole(SOCIAL)), social)
        .when(value.rlike(_whole(ADDRESS)), address)
        .when(value.rlike(_whole(PHONE)), phone)
        .when(F.startswith(value, F.lit("+")), abroad)
        .otherwise(card)
    )


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced, and ``n_replaced``, the number of values replaced.

    ``key`` selects the permutations: keep it secret, and use the same one
    wherever values must stay linked.  It is not part of the query plan, so it
    reaches neither explained plans nor event logs.  A null text stays null with 0 values;
    an existing column ``n_replaced`` is replaced.
    """
    text = F.col("text")
    secret = documents.sparkSession.createDataFrame([(key,)], "secret string").scalar()
    values = F.when(text.rlike(PRIVATE), F.regexp_extract_all(text, F.lit(PRIVATE), F.lit(0)))
    found = documents.withColumn("_values", values).withColumn("_secret", secret).withColumn(
        "_new", F.transform("_values", lambda v: pseudonym(v, F.col("_secret"))))
    pieces = F.transform(F.arrays_zip(F.split(text, PRIVATE).alias("old"), F.col("_new").alias("new")),
                         lambda x: F.concat(x["old"], F.coalesce(x["new"], F.lit(""))))
    changed = F.size(F.filter(F.arrays_zip(F.col("_values").alias("old"), F.col("_new").alias("new")),
                              lambda x: x["old"] != x["new"])).cast("long")
    has = F.col("_values").isNotNull()
    return found.withColumns({
        "text": F.when(has, F.array_join(pieces, "")).otherwise(text),
        "n_replaced": F.when(has, changed).otherwise(F.lit(0).cast("long")),
    }).drop("_values", "_new", "_secret")
