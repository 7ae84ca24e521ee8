"""Chat formatting: drop logged snapshots that a longer conversation contains, then render.

Chat logs often hold one conversation many times, each time a few turns
longer. Every turn gets a hash of all turns up to it: a sum of hashes that
depend on turn and position, so it can be summed in blocks and one endless
conversation is no burden for a single task. A conversation whose hash is
also that of a longer one's beginning is a snapshot, and an anti-join drops it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skysieve.llm.tables import kept
from skysieve.operators.ranking import ordered_index, running_totals

#: Turns that are ordered together.
BLOCK = 1_000


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns from 0 and hash all turns up to each.

    ``turns`` has conv_id, turn, role and text. Turns go by ``turn`` (null first),
    equal ones by role and text. Returns (conv_id, turn, turn_hash, position, h1,
    h2), with 80 bits of hash in h1 and h2.
    """
    order = F.coalesce("turn", F.lit(-(1 << 62))).cast("bigint")
    said = turns.select("conv_id", order.alias("turn"), F.xxhash64(
        F.coalesce("role", F.lit("")), F.lit(0), F.coalesce("text", F.lit(""))).alias("turn_hash"))
    placed = ordered_index(said, "position", F.floor(F.col("turn") / BLOCK), ["turn", "turn_hash"], ["conv_id"])

    def part(seed: int) -> Column:  # 40 bits, so that sums of millions of turns fit
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "position", "turn_hash"), 24)

    return running_totals(placed, F.floor(F.col("position") / BLOCK), ["position"],
                          {"h1": part(1), "h2": part(2)}, ["conv_id"])


def maximal_conversations(hashes: DataFrame) -> DataFrame:
    """Conversations that no longer one begins with; of equal ones, that with the smallest id.

    Returns (conv_id, n_turns).
    """
    key = ["position", "h1", "h2"]
    ends = hashes.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("end"))
    begun = (hashes.join(ends, "conv_id").filter(F.col("position") < F.col("end.position"))
             .select(*key).distinct())
    return (ends.groupBy("end").agg(F.min("conv_id").alias("conv_id")).select("conv_id", "end.*")
            .join(begun, key, "left_anti")
            .select("conv_id", (F.col("position") + 1).alias("n_turns")))


def rendered_turn(role: Column, text: Column) -> Column:
    """One turn between markers; markers inside the text are broken up."""
    safe = F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("< |im_"))
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("unknown")), F.lit("\n"), safe,
                    F.lit("<|im_end|>\n"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Render the maximal conversations of a log.

    Returns conv_id, n_turns, position and text, one row per turn, so that no conversation is too
    long for a row. The texts in order of position, put together, are the conversation.
    Rows without conv_id are left out; a null text is an empty turn, a null role "unknown",
    and repeated rows are turns of their own. Other columns are ignored.
    """
    turns = turns.select("conv_id", "turn", "role", "text").filter("conv_id is not null")
    hashes = kept(prefix_hashes(turns).select("conv_id", "turn", "turn_hash", "position", "h1", "h2"),
                  "chat-prefixes")
    chosen = hashes.join(maximal_conversations(hashes), "conv_id")
    # Equal turns of one conversation have equal texts, so each hash needs its text once.
    texts = turns.select("conv_id", rendered_turn(F.col("role"), F.col("text")).alias("said"), F.xxhash64(
        F.coalesce("role", F.lit("")), F.lit(0), F.coalesce("text", F.lit(""))).alias("turn_hash"))
    said = texts.groupBy("conv_id", "turn_hash").agg(F.min("said").alias("said"))
    return (chosen.join(said, ["conv_id", "turn_hash"])
            .select("conv_id", "n_turns", "position", F.col("said").alias("text")))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rendered maximal conversations of the ``conversations`` table."""
    return format_chats(spark.read.parquet(f"{tables_dir.rstrip('/')}/conversations.parquet"))
