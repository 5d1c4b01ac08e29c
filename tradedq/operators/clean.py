"""Cleaning of the raw trade export.

The cleaning stage, in order: trim every column, turn the text ``nan`` into null,
keep the latest booking of each trade, parse dates and the booking time, and drop
trades whose instrument is not permitted. Deduplication runs before the instrument
filter, so a trade whose latest booking carries a bad instrument disappears.
Amounts stay text; rules coerce them when they need a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradedq.functions import nan_to_null, parse_date, parse_money, parse_timestamp, strip
from tradedq.schemas import DATE_COLUMNS, PERMITTED_INSTRUMENTS, TRADE_COLUMNS


def _text_columns(df: DataFrame, columns: list[str] | None) -> list[str]:
    if columns is not None:
        return columns
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def strip_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Trim outer Unicode white space from every text column (or the given ones)."""
    return df.withColumns({c: strip(c) for c in _text_columns(df, columns)})


def normalize_nulls(df: DataFrame, columns: list[str] | None = None, tokens: tuple[str, ...] = ("nan",)) -> DataFrame:
    """Turn values exactly equal to a missing-value token into null; empty strings stay."""
    return df.withColumns({c: nan_to_null(c, tokens) for c in _text_columns(df, columns)})


def parse_dates(df: DataFrame, columns: list[str] = DATE_COLUMNS, trim: bool = True) -> DataFrame:
    """Parse ISO date text into dates; anything else becomes null."""
    return df.withColumns({c: parse_date(c, trim) for c in columns})


def standardize_dates(df: DataFrame, columns: list[str] = DATE_COLUMNS) -> DataFrame:
    """Re-render date text as ``yyyy-MM-dd``; unparseable values become null."""
    return df.withColumns({c: F.date_format(parse_date(c), "yyyy-MM-dd") for c in columns})


def parse_timestamps(df: DataFrame, column: str = "booking_timestamp", trim: bool = True) -> DataFrame:
    """Parse the booking time text into a zone-less timestamp; bad values become null."""
    return df.withColumn(column, parse_timestamp(column, trim))


def coerce_numeric(df: DataFrame, column: str = "notional_amount", output: str = "notional_value") -> DataFrame:
    """Add ``output``: the exact decimal value of the amount text, null for non-numbers."""
    return df.withColumn(output, parse_money(column))


def latest_first(columns: list[str] = TRADE_COLUMNS, trimmed: bool = False) -> list[Column]:
    """Sort order that puts the current version of a trade first.

    Latest parsed booking time first (unparseable times lose), then the larger numeric
    notional (null lowest), then the greatest row by its text columns in table order
    (null lowest), which makes the choice deterministic and collapses exact repeats.
    ``trimmed`` says the text is already trimmed, so parsing skips trimming.
    """
    return [
        parse_timestamp("booking_timestamp", trim=not trimmed).desc_nulls_last(),
        parse_money("notional_amount", trim=not trimmed).desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in columns],
    ]


def rank_bookings(df: DataFrame, key: Column | str = "trade_id", order: list[Column] | None = None) -> DataFrame:
    """Add ``booking_rank``: 1 for the booking of each key that cleaning keeps.

    All null keys form one group, as in the data dictionary.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    window = Window.partitionBy(key_col).orderBy(*(order or latest_first()))
    return df.withColumn("booking_rank", F.row_number().over(window))


def dedup_keep_latest(df: DataFrame, key: str = "trade_id", trimmed: bool = False) -> DataFrame:
    """Keep the latest booking of each ``key`` value (compared as stored).

    Planned as a ``row_number() == 1`` filter, which Spark executes with a partial
    per-partition top-1 before the shuffle, so a hot key (for example all null IDs)
    sends at most one row per input partition across the network.
    """
    ranked = rank_bookings(df, key, latest_first(trimmed=trimmed))
    return ranked.where(F.col("booking_rank") == 1).drop("booking_rank")


def filter_permitted(df: DataFrame, column: str = "instrument_type", permitted: list[str] = PERMITTED_INSTRUMENTS) -> DataFrame:
    """Keep rows whose trimmed instrument is permitted (exact case); rows come back unchanged."""
    return df.where(F.coalesce(strip(column).isin(permitted), F.lit(False)))


def trimmed_text(df: DataFrame, columns: list[str] = TRADE_COLUMNS, others: tuple[Column, ...] = ()) -> DataFrame:
    """Step one of cleaning: trim every column and null the ``nan`` token; ``others`` are added as they are.

    Trimming is its own projection so that each value is trimmed once; the token test then
    reads the trimmed column instead of repeating the trim.
    """
    trimmed = df.select(*[strip(c).alias(c) for c in columns], *others)
    return trimmed.select(*[nan_to_null(c).alias(c) for c in columns], *trimmed.columns[len(columns) :])


def clean_transactions(raw: DataFrame, permitted: list[str] = PERMITTED_INSTRUMENTS) -> DataFrame:
    """The whole cleaning stage: trimmed text, latest booking per trade, typed dates, permitted only.

    Output: the 16 columns, dates as dates, ``booking_timestamp`` as a zone-less timestamp,
    everything else trimmed text. Cleaning the output again changes nothing.
    """
    text = trimmed_text(raw.select([F.col(c).cast("string").alias(c) for c in TRADE_COLUMNS]))
    latest = dedup_keep_latest(text, trimmed=True)
    typed = parse_timestamps(parse_dates(latest, trim=False), trim=False)
    return typed.where(F.coalesce(F.col("instrument_type").isin(permitted), F.lit(False)))


def cleaning_audit(raw: DataFrame, permitted: list[str] = PERMITTED_INSTRUMENTS) -> DataFrame:
    """Every raw row with the columns cleaning repaired and its fate.

    ``repaired_columns`` lists, in table order, the columns whose value trimming or the
    ``nan`` token changed. ``fate`` is KEPT for the booking cleaning keeps, INVALID_INSTRUMENT
    when that booking's instrument is not permitted, and SUPERSEDED otherwise. The ranking is
    the one ``clean_transactions`` uses, with the raw text as the last tie-break, so exactly one
    row per trade is KEPT or INVALID_INSTRUMENT.

    Only the winning booking of each trade is ranked across the network. It is then found again by
    its whole text among the different raw rows, so the rows of a hot trade ID never meet in one
    task; a row exported several times is counted first, and one of its copies wins.
    """
    cleaned_name = {c: f"_clean_{c}" for c in TRADE_COLUMNS}

    def with_clean(rows: DataFrame, *others: str) -> DataFrame:
        trimmed = rows.select(*TRADE_COLUMNS, *others, *[strip(c).alias(cleaned_name[c]) for c in TRADE_COLUMNS])
        return trimmed.select(*TRADE_COLUMNS, *others, *[nan_to_null(cleaned_name[c]).alias(cleaned_name[c]) for c in TRADE_COLUMNS])

    cleaned = {c: F.col(cleaned_name[c]) for c in TRADE_COLUMNS}
    repaired = F.array_compact(
        F.array(*[F.when(F.col(c).isNotNull() & ~F.col(c).eqNullSafe(cleaned[c]), F.lit(c)) for c in TRADE_COLUMNS])
    )
    order = [
        parse_timestamp(cleaned["booking_timestamp"], trim=False).desc_nulls_last(),
        parse_money(cleaned["notional_amount"], trim=False).desc_nulls_last(),
        *[cleaned[c].desc_nulls_last() for c in TRADE_COLUMNS],
        *[F.col(c).desc_nulls_last() for c in TRADE_COLUMNS],
    ]
    booking = F.struct(*TRADE_COLUMNS).alias("booking")
    won = F.when(F.coalesce(cleaned["instrument_type"].isin(permitted), F.lit(False)), "KEPT").otherwise("INVALID_INSTRUMENT")
    winners = rank_bookings(with_clean(raw), cleaned["trade_id"], order).where("booking_rank = 1").select(booking, won.alias("won"))
    copies = raw.groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).select(booking, "copies")
    marked = copies.join(winners, "booking", "left").select("booking.*", "won", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    fate = F.when(F.col("copy") == 1, F.coalesce("won", F.lit("SUPERSEDED"))).otherwise("SUPERSEDED")
    return with_clean(marked, "won", "copy").select(*TRADE_COLUMNS, repaired.alias("repaired_columns"), fate.alias("fate"))
