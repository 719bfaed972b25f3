"""Training examples from dialogues, once from the perspective of each participant.

For every speaker the dialogue is rendered with that speaker as the assistant and the others as
users with names.  The mask marks the characters to learn: what the speaker says, with the marker
that ends the turn.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from portada.session import checkpoint_root

START, END = "<|im_start|>", "<|im_end|>"
SEGMENT_BYTES = 16 << 20


def perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text",
                 segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """One row per dialogue and speaker: ``conv_id``, ``segment``, ``speaker``, ``n_turns``,
    ``text`` and ``mask``, the spans (``start``, ``end``) of the characters to learn.

    Turns are put in order; equal turn numbers are ordered by speaker and text, and repeated rows
    are repeated turns.  ``system`` speaks as itself and has no perspective, nor do turns without a
    speaker, which are shown as an unnamed user's.  Null texts are empty, and turns without a number
    come first.  Only a dialogue of over ``segment_bytes`` is rendered in segments, so that no row
    outgrows memory; each speaker gets all of them, silent or not, and ``segment`` gives their order.
    Markers within a text or a name are broken up so that it cannot forge a turn; in the names shown,
    control characters and line ends are spaces.
    """
    said = _unmarked(F.coalesce(F.col(text_col), F.lit("")))
    turns = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                         F.col(role_col).alias("who"), said.alias("said"))
    size = (F.octet_length("said") + F.coalesce(F.octet_length("who"), F.lit(0))
            + len(f"{START}user name=\n{END}\n")).cast("long")
    long = (turns.groupBy("conv_id").agg(F.sum(size).alias("total"))
            .where(F.col("total") > segment_bytes))
    total = long.agg(F.sum("total")).first()[0]
    if not total:
        return _rendered(_whole(turns))

    checkpoint_root(turns.sparkSession)
    long = long.select(F.col("conv_id").alias("_conv")).checkpoint()
    same = F.col("conv_id").eqNullSafe(F.col("_conv"))
    cut = _segments(turns.join(long, same, "left_semi").withColumn("size", size), segment_bytes,
                    1 + total // segment_bytes)
    speakers = cut.where("who <> 'system'").select(F.col("conv_id").alias("_conv"),
                                                   F.col("who").alias("speaker")).distinct()
    return _rendered(_whole(turns.join(long, same, "left_anti")).unionByName(
        _gathered(cut).join(speakers, same).drop("_conv")))


def _unmarked(text: Column) -> Column:
    return F.replace(text, F.lit("<|im_"), F.lit("<| im_"))


def _segments(turns: DataFrame, segment_bytes: int, parts: int) -> DataFrame:
    """Number the segments of long dialogues by the bytes before each turn.

    Turns are sorted over many tasks, whatever dialogue they belong to; the sizes of these parts
    then tell where each part begins in its dialogue.
    """
    order = ["turn", "who", "said", "row"]
    turns = (turns.withColumn("row", F.monotonically_increasing_id())
             .repartitionByRange(parts, "conv_id", *order)
             .withColumn("part", F.spark_partition_id()).checkpoint())

    def before(column, *group, by):
        window = Window.partitionBy(*group).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    begins = turns.groupBy("conv_id", "part").agg(F.sum("size").alias("size")).select(
        F.col("conv_id").alias("_conv"), F.col("part").alias("_part"),
        before("size", "conv_id", by=["part"]).alias("begin"))
    at = F.col("begin") + F.col("inside")
    return (turns.withColumn("inside", before("size", "conv_id", "part", by=order))
            .join(begins, F.col("conv_id").eqNullSafe(F.col("_conv"))
                  & (F.col("part") == F.col("_part")))
            .select("conv_id", F.floor(at / segment_bytes).cast("long").alias("segment"), "turn",
                    "who", "said").checkpoint())


def _gathered(turns: DataFrame) -> DataFrame:
    return turns.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list(F.struct("turn", "who", "said"))).alias("turns"))


def _whole(turns: DataFrame) -> DataFrame:
    """Dialogues of one segment, once for each speaker."""
    speakers = F.array_distinct(F.filter(F.transform("turns", lambda t: t["who"]),
                                         lambda who: who != "system"))
    return (_gathered(turns.withColumn("segment", F.lit(0).cast("long")))
            .withColumn("speaker", F.explode(speakers)))


@F.arrow_udf(ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType())))
def _spans(heads: pa.Array, bodies: pa.Array, own: pa.Array) -> pa.Array:
    """Where the bodies of a speaker's own turns lie in each text, from the lengths of all turns."""
    counts = pc.list_value_length(heads).to_numpy()
    head, body = (x.flatten().to_numpy().astype(np.int64) for x in (heads, bodies))
    own = own.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(counts)), counts)
    ends = np.r_[0, np.cumsum(head + body + 1)]
    start = ends[:-1] + head - ends[np.cumsum(counts) - counts][row]
    bounds = np.r_[0, np.cumsum(np.bincount(row[own], minlength=len(counts)))]
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(x[own], pa.int32()) for x in (start, start + body)], ["start", "end"]))


def _rendered(seen: DataFrame) -> DataFrame:
    def shown(turn):
        own = turn["who"].eqNullSafe(F.col("speaker"))
        role = (F.when(own, "assistant").when(turn["who"] == "system", "system")
                .when(turn["who"].isNull(), "user")
                .otherwise(F.concat(F.lit("user name="), F.regexp_replace(
                    _unmarked(turn["who"]), r"[\p{Cc}\p{Zl}\p{Zp}]", " "))))
        return F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
                        F.concat(turn["said"], F.lit(END)).alias("body"), own.alias("own"))

    seen = seen.withColumn("shown", F.transform("turns", shown))
    text = F.array_join(F.transform("shown", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))),
                        "")
    mask = _spans(F.transform("shown", lambda t: F.length(t["head"])),
                  F.transform("shown", lambda t: F.length(t["body"])),
                  F.transform("shown", lambda t: t["own"]))
    return seen.select("conv_id", "segment", "speaker", F.size("turns").alias("n_turns"),
                       text.alias("text"), mask.alias("mask"))
