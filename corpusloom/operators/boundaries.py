"""Documents found again in token streams that kept no list of them, by their special ids.

A document begins at offset 0 and after each end id (EOS). A begin id (BOS) inside a
document ends it as well. Some tokenizers have one id for both: it is BOS where a
document begins and EOS elsewhere. What it means then depends on how many of it
stand in a row before, and such a run can cross any number of segments. So each
segment first tells where its last other id is, a scan carries that forward,
and every segment can then be read by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusloom.operators.ordering import largest_before, prefix_scan, width_bucket
from corpusloom.operators.segments import START_BUCKET_TOKENS, canonical_segments, segment_facts
from corpusloom.session import fresh_dir


def _ends() -> object:
    """Arrow function: where documents begin in a segment, except at the stream's start, and whether EOS ended the one before.

    Everything that it uses is inside it, so workers need no copy of this package.
    """
    import pyarrow as pa

    def ends(rows: pa.Array) -> pa.Array:
        import numpy as np

        lists = rows.field("ids")
        at, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        begins, closed, sizes = [], [], []
        for i, (start, bos, eos, run) in enumerate(zip(*(rows.field(f).to_pylist() for f in ("start", "bos", "eos", "run")))):
            ids = values[at[i]:at[i + 1]]
            if bos != eos:
                after = start + np.flatnonzero(ids == eos) + 1
                new = start + np.flatnonzero(ids == bos) if bos is not None else after[:0]
                new = np.setdiff1d(new[new > 0], after)
            else:
                # places of the shared id, and where the run of it that each belongs to begins
                found = np.flatnonzero(ids == eos)
                first = np.append(True, np.diff(found) > 1)[:len(found)]
                runs = np.maximum.accumulate(np.where(first, found, 0)) + start
                if len(found) and found[0] == 0:
                    runs[runs == start] = run
                odd = (start + found - runs) % 2 == 1
                after, new = start + found[np.where(runs == 0, odd, ~odd)] + 1, found[:0]
            begins += [after, new]
            closed += [np.ones(len(after), bool), np.zeros(len(new), bool)]
            sizes.append(len(after) + len(new))
        pairs = pa.StructArray.from_arrays([pa.array(np.concatenate([*begins, np.empty(0)]).astype(np.int64)),
                                            pa.array(np.concatenate([*closed, np.empty(0, bool)]))], names=["at", "ended"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pairs)

    ends.__annotations__ = {"rows": pa.Array, "return": pa.Array}
    return F.arrow_udf(ends, "array<struct<at: bigint, ended: boolean>>")


def files_left_out(token_files: DataFrame, specs: DataFrame) -> DataFrame:
    """Files whose documents can't be told: ``file_name, reason``.

    Their segments leave a gap, overlap or share a start (``not_tiled``), or
    their tokenizer has no known end id (``unknown_tokenizer``).
    """
    facts = segment_facts(token_files)
    placed = prefix_scan(facts, ["start", "n_ids"], width_bucket("start", START_BUCKET_TOKENS), ["file_name"], pos=None,
                         sum_of="n_ids", start="_offset")
    broken = placed.where("start != _offset").select("file_name", F.lit("not_tiled").alias("reason"))
    known = specs.where("eos_id is not null").select("tokenizer")
    named = token_files.groupBy("file_name").agg(F.min("tokenizer").alias("tokenizer"))
    unknown = named.join(known, "tokenizer", "left_anti").select("file_name", F.lit("unknown_tokenizer").alias("reason"))
    return broken.unionByName(unknown).groupBy("file_name").agg(F.min("reason").alias("reason"))


def recover_documents(token_files: DataFrame, specs: DataFrame, left_out: DataFrame) -> DataFrame:
    """Every document of the files that are not in ``left_out``: ``file_name, start, len, ended``.

    ``len`` counts BOS and EOS, and ``ended`` says whether there is an EOS. The rows of a
    file tile its stream, however it was cut into segments.
    """
    spark = token_files.sparkSession
    special = specs.select("tokenizer", F.col("eos_id").alias("eos"), F.when(F.col("add_bos"), F.col("bos_id")).alias("bos"))
    tokenizers = token_files.groupBy("file_name").agg(F.min("tokenizer").alias("tokenizer")).join(special, "tokenizer")
    whole = (canonical_segments(token_files).drop("tokenizer", "dtype").join(left_out, "file_name", "left_anti")
             .join(tokenizers.drop("tokenizer"), "file_name"))

    # the place after a segment's last id that is not the shared one; it carries over segments that have no other
    others = F.array_position(F.transform(F.reverse("ids"), lambda x: x != F.col("eos")), True)
    shared = F.col("bos").eqNullSafe(F.col("eos"))
    last = F.when(shared & (others > 0), F.col("start") + F.col("n_ids") - others + 1)
    path = fresh_dir(spark, "segment-ends")
    largest_before(whole.select("file_name", "start", last.alias("other")), "start", width_bucket("start", START_BUCKET_TOKENS),
                   ["file_name"], "other", "run").select("file_name", "start", F.coalesce("run", F.lit(0)).alias("run")).write.parquet(path)
    read = whole.join(spark.read.parquet(path), ["file_name", "start"]).select(
        "file_name", F.explode(_ends()(F.struct("ids", "start", "bos", "eos", "run"))).alias("e"))

    totals = whole.groupBy("file_name").agg(F.sum("n_ids").alias("at")).withColumn("ended", F.lit(False))
    borders = read.select("file_name", "e.at", "e.ended").unionByName(totals).groupBy("file_name", "at").agg(
        F.max("ended").alias("ended"))
    return largest_before(borders, "at", width_bucket("at", START_BUCKET_TOKENS), ["file_name"], "at", "before").select(
        "file_name", F.coalesce("before", F.lit(0)).alias("start"), (F.col("at") - F.coalesce("before", F.lit(0))).alias("len"), "ended")
