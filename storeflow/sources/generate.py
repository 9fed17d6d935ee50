"""Generated tables: number series, calendars and seeded synthetic documents.

Everything is generated on executors from ``spark.range`` and hash functions
of (seed, row number, field), so the output is the same for the same
parameters whatever the number of partitions, and no data passes through
the driver.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.operators.ordering import with_row_index
from storeflow.sources.schemas import ADDRESS, ITEM

_UNITS = {"day": "DAY", "week": "WEEK", "month": "MONTH", "quarter": "QUARTER",
          "year": "YEAR", "hour": "HOUR", "minute": "MINUTE", "second": "SECOND"}


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` from 1 to ``upper_bound`` inclusive."""
    if upper_bound <= 0:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def _intervals_between(datepart: str, start: dt.datetime, end: dt.datetime) -> int:
    """Calendar boundaries crossed from ``start`` to ``end`` (weeks start on Monday)."""
    if datepart == "day":
        return (end.date() - start.date()).days
    if datepart == "week":
        s = start.date() - dt.timedelta(days=start.weekday())
        e = end.date() - dt.timedelta(days=end.weekday())
        return (e - s).days // 7
    if datepart == "month":
        return (end.year - start.year) * 12 + end.month - start.month
    if datepart == "quarter":
        return (end.year - start.year) * 4 + (end.month - 1) // 3 - (start.month - 1) // 3
    if datepart == "year":
        return end.year - start.year
    seconds = {"hour": 3600, "minute": 60, "second": 1}[datepart]
    return int((end - start).total_seconds() // seconds)


def date_spine(spark: SparkSession, datepart: str, start, end) -> DataFrame:
    """Calendar column ``date_<datepart>``: ``start`` plus i units for i below
    the number of unit boundaries between ``start`` and ``end`` (end excluded)."""
    datepart = datepart.lower()
    if datepart not in _UNITS:
        raise ValueError(f"unknown datepart {datepart!r}")
    to_dt = (lambda v: v if isinstance(v, dt.datetime)
             else dt.datetime.combine(v, dt.time()) if isinstance(v, dt.date)
             else dt.datetime.fromisoformat(str(v)))
    s, e = to_dt(start), to_dt(end)
    n = _intervals_between(datepart, s, e)
    if n <= 0:
        raise ValueError("the end must come after the start")
    base = F.lit(s.isoformat(sep=" ")).cast("timestamp_ntz")
    return spark.range(n).select(
        F.timestamp_add(_UNITS[datepart], F.col("id"), base).cast("timestamp_ntz")
        .alias(f"date_{datepart}"))


def day_calendar(bounds: DataFrame, start: str, end_exclusive: str,
                 name: str = "date_day") -> DataFrame:
    """Explode one row of (start date, end date) bounds into one row per day.

    The bounds come from an aggregate, so the calendar is computed on
    executors; it has one row per day, however large the data behind it.
    """
    days = F.sequence(F.col(start), F.date_sub(F.col(end_exclusive), 1), F.expr("INTERVAL 1 DAY"))
    return (bounds.filter(F.col(start).isNotNull() & (F.col(end_exclusive) > F.col(start)))
            .select(F.explode(days).alias(name)))


# Words the synthetic documents are made from.
FIRST_NAMES = ["Ana", "Bruno", "Carla", "Diego", "Eduarda", "Felipe", "Gabriela", "Heitor",
               "Isabela", "João", "Larissa", "Marcelo", "Natália", "Otávio", "Patrícia",
               "Rafael", "Sofia", "Thiago", "Valéria", "Vinícius"]
LAST_NAMES = ["Almeida", "Barbosa", "Cardoso", "Costa", "Ferreira", "Gomes", "Lima",
              "Martins", "Oliveira", "Pereira", "Ribeiro", "Rocha", "Santos", "Silva", "Souza"]
MAIL_DOMAINS = ["mail.example", "correio.example", "caixapostal.example"]
STATES = ["SP", "RJ", "MG", "RS", "PR", "SC", "BA", "PE", "CE", "DF", "GO", "ES"]
CITIES = ["Campo Verde", "Nova Bela", "Serra Clara", "Rio do Sossego", "Santa Aurora",
          "Alto Dourado"]
STREETS = ["Ladeira do Moinho", "Alameda dos Ipês", "Rua do Farol Velho", "Estrada da Pedreira"]
PRODUCT_WORDS = ["Bule", "Tapete", "Abajur", "Guarda-chuva", "Panela", "Violão", "Cobertor",
                 "Regador", "Relógio", "Quadro"]
SEGMENTS = ["premium", "standard"]
SYNTHETIC_STATUSES = ["completed", "processing", "cancelled"]


def _draw(seed: int, *parts) -> Column:
    """A non-negative pseudo-random long from the seed and the given parts."""
    return F.abs(F.xxhash64(F.lit(seed), *parts))


def _pick(words: list[str], seed: int, *parts) -> Column:
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, (F.pmod(_draw(seed, *parts), F.lit(len(words))) + 1).cast("int"))


def synthetic_customers(spark: SparkSession, n: int, seed: int = 42,
                        as_of: str = "2025-01-01 00:00:00", duplicate_rate: float = 0.0) -> DataFrame:
    """``n`` seeded customer documents, a share of which repeats another one's id.

    Exactly ``n * duplicate_rate`` rows, rounded down, carry the id of one of the
    other rows; these are the last ones, and the row number alone decides on the
    id. Name, e-mail derived from the name, phone, one of two segments, and a
    creation time 1 to 365 whole days before ``as_of``.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if not 0 <= duplicate_rate < 1:
        raise ValueError("duplicate_rate must lie in [0, 1)")
    n_unique = n - int(Decimal(n) * Decimal(str(duplicate_rate)))
    i = F.col("id")
    first = _pick(FIRST_NAMES, seed, i, F.lit("first"))
    last = _pick(LAST_NAMES, seed, i, F.lit("last"))
    name = F.concat_ws(" ", first, last)
    email = F.concat(F.replace(F.lower(name), F.lit(" "), F.lit(".")), F.lit("@"),
                     _pick(MAIL_DOMAINS, seed, i, F.lit("domain")))
    phone = F.format_string("+55 11 9%04d-%04d", F.pmod(_draw(seed, i, F.lit("p1")), F.lit(10000)),
                            F.pmod(_draw(seed, i, F.lit("p2")), F.lit(10000)))
    age_days = F.pmod(_draw(seed, i, F.lit("age")), F.lit(365)) + 1
    base = F.lit(as_of).cast("timestamp_ntz")
    own = F.when(i < n_unique, i).otherwise(F.pmod(_draw(seed, i, F.lit("copied")), F.lit(n_unique)))
    return spark.range(n).select(
        F.lower(F.hex(F.xxhash64(F.lit(seed), i, F.lit("oid")))).alias("_id"),
        F.format_string("CUST-S%d-%08d", F.lit(seed), own + 1).alias("customer_id"),
        name.alias("name"), email.alias("email"), phone.alias("phone"),
        _pick(SEGMENTS, seed, i, F.lit("segment")).alias("segment"),
        F.timestamp_add("DAY", -age_days, base).alias("created_at"))


def synthetic_orders(spark: SparkSession, customers: DataFrame, n: int, seed: int = 42,
                     as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """``n`` seeded order documents, each for an existing customer row.

    Customers are numbered in (customer_id, _id) order on executors, and each
    order draws a customer number from its hash, then joins to that customer:
    an equi-join on a uniform key, so no customer becomes a hot partition.
    Orders have 1 to 3 items (quantity 1 to 5, price 20.00 to 1500.00), a
    total equal to the sum of quantity times price, a creation time 1 to 30
    days before ``as_of`` and an update 1 to 72 whole hours later.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    known = customers.filter(F.col("customer_id").isNotNull()).dropDuplicates(["_id"]).select(
        "_id", "customer_id", F.col("name").alias("customer_name"),
        F.col("email").alias("customer_email"))
    indexed = with_row_index(known, ["customer_id", "_id"], "__cust_idx")
    m = indexed.count()
    if m == 0:
        raise ValueError("no customers to generate orders for")
    i = F.col("id")
    n_items = (F.pmod(_draw(seed, i, F.lit("n_items")), F.lit(3)) + 1).cast("int")

    def item(k: Column) -> Column:
        prod = F.pmod(_draw(seed, i, k, F.lit("product")), F.lit(240)) + 1
        return F.struct(
            F.format_string("PROD-%04d", prod).alias("product_id"),
            F.concat_ws(" ", _pick(PRODUCT_WORDS, seed, prod, F.lit("word")),
                        prod.cast("string")).alias("name"),
            (F.pmod(_draw(seed, i, k, F.lit("qty")), F.lit(5)) + 1).cast("int").alias("qty"),
            ((F.pmod(_draw(seed, i, k, F.lit("price")), F.lit(148001)) + 2000) / F.lit(100.0))
            .alias("price")).cast(ITEM)

    items = F.transform(F.sequence(F.lit(1), n_items), item)
    total = F.round(F.aggregate(items, F.lit(0.0), lambda acc, x: acc + x["qty"] * x["price"]), 2)
    base = F.lit(as_of).cast("timestamp_ntz")
    age_s = F.pmod(_draw(seed, i, F.lit("age")), F.lit(29 * 86400 + 1)) + 86400
    created = F.timestamp_add("SECOND", -age_s, base)
    hours = F.pmod(_draw(seed, i, F.lit("hours")), F.lit(72)) + 1
    zip_code = F.format_string("%05d-%03d", F.pmod(_draw(seed, i, F.lit("zip5")), F.lit(100000)),
                               F.pmod(_draw(seed, i, F.lit("zip3")), F.lit(1000)))
    address = F.struct(
        F.concat_ws(", ", _pick(STREETS, seed, i, F.lit("street")),
                    (F.pmod(_draw(seed, i, F.lit("number")), F.lit(2000)) + 1).cast("string"))
        .alias("street"),
        _pick(CITIES, seed, i, F.lit("city")).alias("city"),
        _pick(STATES, seed, i, F.lit("state")).alias("state"),
        zip_code.alias("zip")).cast(ADDRESS)
    orders = spark.range(n).select(
        i.alias("__order_idx"),
        F.pmod(_draw(seed, i, F.lit("customer")), F.lit(m)).alias("__cust_idx"),
        F.format_string("ORD-S%d-%010d", F.lit(seed), i + 1).alias("order_id"),
        _pick(SYNTHETIC_STATUSES, seed, i, F.lit("status")).alias("status"),
        total.alias("total_amount"),
        F.lit("BRL").alias("currency"),
        items.alias("items"),
        address.alias("shipping_address"),
        created.alias("created_at"),
        F.timestamp_add("HOUR", hours, created).alias("updated_at"))
    joined = orders.join(indexed, "__cust_idx", "inner")
    return joined.select("order_id", "customer_id", "customer_name", "customer_email", "status",
                         "total_amount", "currency", "items", "shipping_address", "created_at",
                         "updated_at")
