"""Saved networks: which tensors scoring needs, and which saves have them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BILSTM_LAYERS = 3
CONV_BLOCKS = 3
DENSE_LAYERS = (0, 3, 6)   # places of the dense layers among activations and dropout
NORM = ("weight", "bias", "running_mean", "running_var")

REQUIRED_TENSORS = {
    "bilstm": [f"lstm.{part}_l{k}{way}" for k in range(BILSTM_LAYERS) for way in ("", "_reverse")
               for part in ("weight_ih", "weight_hh", "bias_ih", "bias_hh")]
    + [f"batch_norm.{part}" for part in NORM]
    + [f"{layer}.{part}" for layer in ("fc1", "fc2") for part in ("weight", "bias")],
    "cnn": [f"conv_blocks.{b}.0.{part}" for b in range(CONV_BLOCKS) for part in ("weight", "bias")]
    + [f"conv_blocks.{b}.1.{part}" for b in range(CONV_BLOCKS) for part in NORM]
    + [f"fc_layers.{j}.{part}" for j in DENSE_LAYERS for part in ("weight", "bias")],
}


def _whole(tensor: Column) -> Column:
    """Whether a tensor holds as many values as its shape says."""
    values = F.aggregate(tensor["shape"], F.lit(1).cast("long"), lambda total, size: total * size)
    return F.coalesce(F.size(tensor["data"]) == values, F.lit(False))


def check_networks(saves: DataFrame) -> DataFrame:
    """Saves of known network kinds with ``lacks``, the needed tensors that are absent or cut short."""
    names = F.create_map(*[F.lit(x) for kind, needed in REQUIRED_TENSORS.items() for x in (kind, needed)])
    whole = F.transform(F.filter("tensors", _whole), lambda t: t["name"])
    return saves.where(F.col("model").isin(*REQUIRED_TENSORS)).withColumn(
        "lacks", F.array_except(names[F.col("model")], F.coalesce(whole, F.array().cast("array<string>"))))


def usable_networks(checked: DataFrame) -> DataFrame:
    """The latest complete save of each run (ties: the larger ``save_id``).

    The choice is made on the light columns, so weights are not aggregated.
    """
    complete = checked.where(F.size("lacks") == 0)
    latest = complete.groupBy("run_id").agg(F.max_by("save_id", F.struct("saved_at", "save_id")).alias("save_id"))
    return complete.join(latest, ["run_id", "save_id"], "left_semi").drop("lacks")
