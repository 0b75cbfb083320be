"""Synthetic valid tickets for load tests and demos.

Random values are derived by hashing the seed and the row number, so a given seed produces the same tickets on any
cluster and task retries are deterministic.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketloom.functions.times import SECOND, format_instant, shift_timestamp
from ticketloom.model import (
    CUSTOMER_PREFIX,
    PRIORITIES,
    REQUEST_TYPES,
    TICKET_FIELDS,
    TICKET_PREFIX,
)
from ticketloom.sources.tables import SCHEMAS

# Ticket IDs have eight hex digits; customer numbers have four decimal digits.
ID_SPACE = 1 << 32
CUSTOMER_NUMBERS = range(1000, 10000)

_MAX_BROADCAST_BYTES = 10 << 20
_BUILT_IN_SAMPLES = (
    ("TECHNICAL", "Le terminal du quai perd le réseau chaque matin."),
    ("TECHNICAL", "Plus aucune imprimante ne répond au deuxième étage."),
    ("BILLING", "Le montant prélevé ne correspond pas à notre commande."),
    ("BILLING", "Pouvez-vous nous adresser un duplicata du dernier avoir ?"),
    ("BUG", "Le calendrier saute une semaine au changement de mois."),
    ("BUG", "La recherche ignore les noms composés."),
    ("FEATURE_REQUEST", "Nous souhaitons épingler nos écrans préférés."),
    ("FEATURE_REQUEST", "Un rappel par SMS nous serait très utile."),
    ("GENERAL", "Quels sont vos horaires pendant l'été ?"),
    ("GENERAL", "Notre siège change d'adresse le mois prochain."),
)


def built_in_samples(spark: SparkSession) -> DataFrame:
    """Return sample texts for each request type, as a fallback when there is no `request_samples` table."""
    rows = [(sample_id, *sample) for sample_id, sample in enumerate(_BUILT_IN_SAMPLES)]
    return spark.createDataFrame(rows, SCHEMAS["request_samples"])


def generate_batch(
    samples: DataFrame,
    num_rows: int,
    seed: int,
    start: datetime,
    step: timedelta = SECOND,
) -> DataFrame:
    """Generate `num_rows` tickets with unique IDs and creation times `step` apart, beginning at `start`.

    Customer, priority and request type are sampled uniformly and independently. The request text is chosen from
    the `samples` for that type.
    """
    if not 0 <= num_rows <= ID_SPACE:
        raise ValueError(
            f"Between 0 and {ID_SPACE} tickets can have unique ids, not {num_rows}."
        )
    row_numbers = samples.sparkSession.range(num_rows).toDF("number")
    if num_rows == 0:
        return row_numbers.select(*(F.lit("").alias(name) for name in TICKET_FIELDS))
    timestamped_rows = row_numbers.withColumn(
        "time", shift_timestamp(F.lit(start), step, F.col("number"))
    )
    return _build_random_tickets(timestamped_rows, samples, seed)


def generate_stream(samples: DataFrame, rows_per_second: int, seed: int) -> DataFrame:
    """Generate a stream of synthetic tickets timestamped at emission. The stream fails if unique IDs run out."""
    rate_stream = samples.sparkSession.readStream.load(
        format="rate", rowsPerSecond=rows_per_second
    )
    number = F.when(F.col("value") < ID_SPACE, F.col("value")).otherwise(
        F.raise_error("All ticket ids are used up.")
    )
    return _build_random_tickets(
        rate_stream.select(number.alias("number"), F.col("timestamp").alias("time")),
        samples,
        seed,
    )


def _build_random_tickets(
    numbered_rows: DataFrame, samples: DataFrame, seed: int
) -> DataFrame:
    def sample_index(field: str, num_choices: Column | int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed), F.lit(field), "number"), F.lit(num_choices)
        ).cast("int")

    valid_samples = samples.filter(
        F.col("request_type").isin(*REQUEST_TYPES) & (F.col("request") != "")
    )
    type_stats = (
        valid_samples.groupBy("request_type")
        .agg(F.count("*"), F.sum(F.octet_length("request")))
        .collect()
    )
    if not type_stats:
        raise ValueError("No sample has both a known request type and a text.")
    texts_per_type = {
        request_type: count for request_type, count, _ in sorted(type_stats)
    }
    text_index = (
        F.row_number().over(Window.partitionBy("request_type").orderBy("sample_id")) - 1
    )
    texts = valid_samples.select("request_type", text_index.alias("text_no"), "request")
    if sum(size_bytes for _, _, size_bytes in type_stats) <= _MAX_BROADCAST_BYTES:
        texts = F.broadcast(texts)

    type_index = sample_index("request_type", len(texts_per_type))
    customer_number = (
        sample_index("customer_id", len(CUSTOMER_NUMBERS)) + CUSTOMER_NUMBERS.start
    )
    tickets = numbered_rows.select(
        F.concat(
            F.lit(TICKET_PREFIX),
            F.lpad(F.hex(_permute_uint32(F.col("number"), seed)), 8, "0"),
        ).alias("ticket_id"),
        F.concat(F.lit(CUSTOMER_PREFIX), customer_number.cast("string")).alias(
            "customer_id"
        ),
        format_instant("time").alias("created_at"),
        F.lit(list(texts_per_type))[type_index].alias("request_type"),
        F.lit(list(PRIORITIES))[sample_index("priority", len(PRIORITIES))].alias(
            "priority"
        ),
        sample_index("request", F.lit(list(texts_per_type.values()))[type_index]).alias(
            "text_no"
        ),
    )
    return tickets.join(texts, ["request_type", "text_no"]).select(*TICKET_FIELDS)


def _permute_uint32(number: Column, seed: int) -> Column:
    """Apply a pseudorandom permutation to 32-bit integers. Each step is invertible, so there are no collisions."""
    mask = ID_SPACE - 1
    mixed = number.bitwiseXOR(F.xxhash64(F.lit(seed))).bitwiseAND(mask)
    for odd_factor in (1_664_525, 22_695_477):
        product = (mixed * odd_factor).bitwiseAND(mask)
        mixed = product.bitwiseXOR(F.shiftright(product, 16))
    return mixed
