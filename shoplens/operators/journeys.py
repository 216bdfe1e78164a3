"""Marketing channels on the way to an install: what would be lost without one of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ordered import DEFAULT_ROWS_PER_BLOCK, with_previous

CLICK, INSTALL = "CLICK", "INSTALL"
#: The steps between channels are solved as one matrix, which so many channels still allow.
MOST_CHANNELS = 5000


def channel_steps(actions: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """origin, target, n: how often users went from one place to the next on their paths.

    A user's clicks up to an install, or to the end, are a path from the start through the channels clicked.
    A place is a struct of ``channel``, which may be NULL, in an array; the start, as an origin, and an install, as a
    target, are empty arrays. Paths that end without an install make no last step. The previous row of a
    user is looked up in blocks of time, so a busy user is no single task.
    """
    steps = actions.where(F.col("behavior").isin(CLICK, INSTALL)).select("user_id", "epoch_ms", "seq", "behavior", "channel")
    before = with_previous(steps, ["user_id"], ["epoch_ms", "seq"], ["behavior", "channel"], rows_per_block=rows_per_block)
    nowhere = F.array().cast("array<struct<channel:string>>")

    def place(behavior: str, channel: str):
        return F.when(F.col(behavior) == CLICK, F.array(F.struct(F.col(channel).alias("channel")))).otherwise(nowhere)

    return before.select(place("prev1_behavior", "prev1_channel").alias("origin"), place("behavior", "channel").alias("target")).where(
        (F.size("origin") > 0) | (F.size("target") > 0)).groupBy("origin", "target").agg(F.count("*").alias("n"))


def removal_effects(steps: np.ndarray, starts: np.ndarray, installs: np.ndarray, clicks: np.ndarray) -> np.ndarray:
    """The share of installs lost without each channel.

    ``steps[i, j]`` counts steps from channel i to j, ``starts`` paths that begin at each channel and ``installs`` those
    that end from it in an install. A walk from i visits j ``visits[i, j]`` times on average, so it comes to j at all
    with the chance ``visits[i, j] / visits[j, j]``; what then leads to an install is lost.
    """
    visits = np.linalg.inv(np.eye(len(clicks)) - steps / clicks[:, None])
    chance = visits @ (installs / clicks)
    first = starts / starts.sum()
    return (first @ visits) / np.diag(visits) * chance / (first @ chance)


def channel_removal(actions: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """channel, clicks, lost_share, lost_installs of every clicked channel; no rows without an install after a click."""
    spark = actions.sparkSession
    found = channel_steps(actions, rows_per_block).limit(MOST_CHANNELS**2).collect()
    name = lambda place: place[0].channel if place else None
    channels = {c: i for i, c in enumerate(sorted({name(r.target) for r in found if r.target}, key=lambda c: (c is not None, c)))}
    if len(channels) > MOST_CHANNELS:
        raise ValueError(f"more than {MOST_CHANNELS} channels")
    n = len(channels)
    steps, starts, installs = np.zeros((n, n)), np.zeros(n), np.zeros(n)
    for r in found:
        if not r.origin:
            starts[channels[name(r.target)]] += r.n
        elif not r.target:
            installs[channels[name(r.origin)]] += r.n
        else:
            steps[channels[name(r.origin)], channels[name(r.target)]] += r.n
    clicks = starts + steps.sum(axis=0)  # each click is the target of one step
    rows = []
    if installs.sum():
        lost = removal_effects(steps, starts, installs, clicks)
        rows = [(c, int(clicks[i]), float(lost[i]), float(lost[i] * installs.sum())) for c, i in channels.items()]
    return spark.createDataFrame(rows, "channel string, clicks bigint, lost_share double, lost_installs double")
