"""Joins of token vectors to lines that avoid shuffling a vector per occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
)

from kithdex.plans.ranking import top_overall
from kithdex.plans.scratch import Stage, materialize
from kithdex.plans.skew import HotKeys, estimate_task_count

# Maximum total number of elements across all broadcast vectors.
_BROADCAST_NUMBERS = 2_000_000


class Occurrences:
    """Rows of ``line_no`` and ``token``, prepared for repeated joins with vectors of size ``width``.

    A bounded set of frequent tokens accounts for most rows. Their vectors are broadcast-joined
    after repartitioning by line. Vectors for all other tokens are joined first and then shuffled.
    """

    def __init__(self, occurrences: DataFrame, hot: HotKeys, width: int):
        counts = occurrences.groupBy("token").count()
        top_tokens = top_overall(
            counts, [desc("count"), "token"], _BROADCAST_NUMBERS // width
        )
        self._places = materialize(top_tokens.select("token", "place"))
        self._hot = hot
        self._columns = occurrences.columns
        with_rank = occurrences.join(broadcast(self._places), "token", "left")
        common_groups = with_rank.filter(isnotnull("place")).groupBy(
            occurrences.drop("token").columns
        )
        self._common = Stage.save(
            common_groups.agg(collect_list(col("place").cast("int")).alias("places")),
            n_entries=coalesce(F.sum(size("places")), lit(0)),
        )
        self._rare = Stage.save(with_rank.filter(isnull("place")).drop("place"))

    def with_vectors(self, vectors: DataFrame) -> DataFrame:
        """Inner-join the occurrences with ``vectors`` on ``token``, partitioned by line."""
        vector_structs = vectors.select("token", struct(*vectors.columns).alias("own"))
        common_vectors = vector_structs.join(broadcast(self._places), "token").select(
            "place", "own"
        )
        n_entries = self._common.measures["n_entries"] + self._rare.n_rows
        return (
            self._hot.join(self._rare.rows, vector_structs, "token")
            .drop("token")
            .unionByName(self._common.rows, allowMissingColumns=True)
            .repartition(
                estimate_task_count(vectors.sparkSession, n_entries // 4), "line_no"
            )
            .withColumn("place", explode_outer("places"))
            .join(broadcast(common_vectors.toDF("place", "shared")), "place", "left")
            .withColumn("found", coalesce("own", "shared"))
            .filter(isnotnull("found"))
            .select(*(name for name in self._columns if name != "token"), "found.*")
        )
