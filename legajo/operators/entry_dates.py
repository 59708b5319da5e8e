"""When register lines were typed, judged by the dates of their neighbours.

Registers have no typing date but are kept roughly in date order, so the median
date of the lines around a line tells when it was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legajo.functions.dates import parse_iso_timestamp
from legajo.functions.text import unicode_trim
from legajo.operators.cases import drop_blank_rows

#: dated lines looked at on either side of a line
NEIGHBOURS = 25
#: sheet rows counted, and dated lines judged, in one piece
PIECE = 100_000

#: delays in days, from and to, with the names of the bands
DELAY_BANDS = ((0, 7, "0-7"), (8, 30, "8-30"), (31, 90, "31-90"), (91, 180, "91-180"), (181, 365, "181-365"),
               (366, None, "366+"))


def neighbour_dates(intake: DataFrame, piece: int = PIECE) -> DataFrame:
    """Lines with ``dia``, their own date as a day number, and ``mediana``, that of the dated lines around them.

    These are up to 25 before and 25 after in the same workbook, and the line
    itself if it has a date. The median is exact: the mean of the two middle
    values where their number is even, null where there are none. Other columns
    stay.

    A long workbook is cut twice. In pieces of sheet rows its dated lines are
    counted, which numbers them all through the workbook; in pieces of that
    numbering, each with the dated lines next to it, medians are taken.
    """
    if piece < NEIGHBOURS:
        raise ValueError(f"a piece must hold {NEIGHBOURS} lines or more")
    day = F.datediff(parse_iso_timestamp(F.col("fecha_ingreso")).cast("date"), F.lit("1970-01-01").cast("date"))
    lines = intake.withColumns({"dia": day, "_piece": F.floor(F.col("sheet_row") / piece)})
    counted = lines.groupBy("source_file", "_piece").agg(F.count("dia").alias("_n"))
    earlier = Window.partitionBy("source_file").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select("source_file", "_piece", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    order = Window.partitionBy("source_file", "_piece").orderBy("sheet_row", "row_id")
    placed = (lines.withColumn("_place", F.count("dia").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .join(before, ["source_file", "_piece"]).withColumn("_place", F.col("_place") + F.col("_before")))
    # dated lines have even places and others the odd one behind, so both have 25 dated lines on either side
    placed = placed.withColumn("_at", 2 * F.col("_place") + F.col("dia").isNull().cast("int"))
    block, rest = F.floor(F.col("_place") / piece), F.col("_place") % piece
    dated = F.col("dia").isNotNull()
    reach = F.filter(F.array(block, F.when(dated & (rest < NEIGHBOURS), block - 1),
                             F.when(dated & (rest >= piece - NEIGHBOURS), block + 1)), lambda b: b.isNotNull())
    dealt = placed.withColumn("_own", block).withColumn("_block", F.explode(reach))
    around = (Window.partitionBy("source_file", "_block").orderBy("_at")
              .rangeBetween(-2 * NEIGHBOURS, 2 * NEIGHBOURS))
    days = F.col("_days")
    middle = (F.get(days, F.floor((F.size(days) - 1) / 2).cast("int")) + F.get(days, F.floor(F.size(days) / 2).cast("int"))) / 2
    return (dealt.withColumn("_days", F.array_sort(F.collect_list("dia").over(around)))
            .filter(F.col("_own") == F.col("_block"))
            .select(*intake.columns, "dia", middle.alias("mediana")))


def late_entry_audit(intake: DataFrame, piece: int = PIECE) -> DataFrame:
    """Per court, dated lines by how long after their date they were typed; bands without lines count 0."""
    lines = intake.select("row_id", "source_file", "sheet_row", "dependencia", "fecha_ingreso")
    late = F.greatest(F.floor(F.col("mediana") - F.col("dia")), F.lit(0))
    counts = [F.count_if((late >= low) & (late <= high if high is not None else F.lit(True))).alias(f"_{k}")
              for k, (low, high, _) in enumerate(DELAY_BANDS)]
    courts = (neighbour_dates(lines, piece).filter("dia is not null")
              .groupBy("dependencia").agg(F.count("*").alias("_all"), *counts))
    bands = F.array(*[F.struct(F.lit(k + 1).alias("orden"), F.lit(name).alias("tramo"), F.col(f"_{k}").alias("lineas"))
                      for k, (_, _, name) in enumerate(DELAY_BANDS)])
    return (courts.select("dependencia", "_all", F.inline(bands))
            .select("dependencia", "orden", "tramo", "lineas", (100 * F.col("lineas") / F.col("_all")).alias("porcentaje")))


def undated_line_recovery(intake: DataFrame, piece: int = PIECE) -> DataFrame:
    """A date for every line that has data but no readable date, and whether its case id bears out the year."""
    lines = intake.select("row_id", "source_file", "sheet_row", "dependencia", "fecha_ingreso", "ipp",
                          "tipo_tramite", "caratula_anonimizada", "delito")
    undated = drop_blank_rows(neighbour_dates(lines, piece).filter("dia is null"))
    proposed = F.date_from_unix_date(F.floor("mediana").cast("int"))
    year = 2000 + F.regexp_extract(unicode_trim(F.col("ipp")), r"([0-9]{2})/[0-9]{2}$", 1).try_cast("int")
    return (undated.select("row_id", "dependencia", proposed.alias("fecha_propuesta"), year.alias("anio_ipp"))
            .withColumn("confirmada", F.col("anio_ipp") == F.year("fecha_propuesta")))
