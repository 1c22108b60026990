"""Blocking and allowing of URLs by rules on hosts and paths, from a sorted digest array.

The rules' 64-bit xxhash digests lie sorted in one file, followed by the rules
themselves.  Spark sends the file to every executor once and workers map it into
memory, so all workers of a machine share one copy however long the list is.  A
URL is looked up by the digests of every rule that could fit it, with one binary
search for all URLs of a batch, and a hit counts only if the stored rule's text
is the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium.llm.common import ascii_lower
from podium.sources.storage import arrow_location, new_work_folder, ship_package


class Rule(NamedTuple):
    """Fits the host and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str


def _digests(texts: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))


class RuleFile:
    """The digest array: a count, sorted digests, ends of the rules' texts, and these texts."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, np.uint8, "r")
        n = int(data[:8].view(np.uint64)[0])
        self.digests = data[8 : 8 + 8 * n].view(np.uint64)
        self.ends = data[8 + 8 * n : 8 + 16 * n].view(np.uint64)
        self.texts = data[8 + 16 * n :]

    @staticmethod
    def content(rules: Iterable[Rule]) -> bytes:
        """The file's bytes.  Of rules with the same host and path the last one holds."""
        last = {f"{rule.host.lower()}\t{rule.path}".encode(): rule.verdict.encode() for rule in rules}
        keys = list(last)
        digests = _digests(keys)
        order = np.argsort(digests, kind="stable")
        texts = [keys[k] + b"\t" + last[keys[k]] for k in order]
        ends = np.cumsum([len(x) for x in texts], dtype=np.uint64)
        return np.uint64(len(texts)).tobytes() + digests[order].tobytes() + ends.tobytes() + b"".join(texts)

    def find(self, keys: list[bytes]) -> list[str | None]:
        """The verdict of each key's rule, or None."""
        wanted = _digests(keys)
        at = np.searchsorted(self.digests, wanted)
        found: list[str | None] = [None] * len(keys)
        for k in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == wanted) if len(self.digests) else ():
            place = int(at[k])
            while place < len(self.digests) and self.digests[place] == wanted[k]:  # colliding rules lie together
                begin = int(self.ends[place - 1]) if place else 0
                key, _, verdict = bytes(self.texts[begin : int(self.ends[place])]).rpartition(b"\t")
                if key == keys[k]:
                    found[k] = verdict.decode()
                    break
                place += 1
        return found


def share_rules(spark: SparkSession, rules: Iterable[Rule]) -> str:
    """Write the rule file to the shared folder and send it to the executors; returns its name."""
    folder = new_work_folder(spark, "url-rules")
    name = f"{folder.rpartition('/')[2]}.bin"
    files, location = arrow_location(folder)
    files.create_dir(location, recursive=True)
    with files.open_output_stream(f"{location}/{name}") as out:
        out.write(RuleFile.content(rules))
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def _judge(name: str, path_lengths: list[int], depth: int, default: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = RuleFile(SparkFiles.get(name))
        for batch in batches:
            hosts = batch.column(batch.num_columns - 2).dictionary_encode()
            paths = batch.column(batch.num_columns - 1)
            rows = hosts.indices.to_numpy()
            names = hosts.dictionary.to_pylist()
            best: list[tuple[int, str | None, str]] = [(-1, None, default)] * len(rows)
            for length in path_lengths:
                starts = pc.utf8_slice_codeunits(paths, 0, length).dictionary_encode()
                # Each pair of host and start of a path is looked up once, under all its parent domains.
                pairs, inverse = np.unique(
                    np.column_stack([rows, starts.indices.to_numpy()]), axis=0, return_inverse=True
                )
                keys, owners = [], []
                texts = starts.dictionary.to_pylist()
                for k, (host, start) in enumerate(pairs.tolist()):
                    if len(texts[start]) == length:
                        labels = names[host].rsplit(".", depth)[-depth:]  # no rule has more
                        keys += [f"{'.'.join(labels[i:])}\t{texts[start]}" for i in range(len(labels))]
                        owners += [k] * len(labels)
                fits = [(-1, None, default)] * len(pairs)
                for key, owner, verdict in zip(keys, owners, rules.find([x.encode() for x in keys]), strict=True):
                    if verdict is not None:
                        fits[owner] = max(fits[owner], (len(key) - 1, key.replace("\t", ""), verdict))
                best = [max(old, fits[k], key=lambda fit: fit[0]) for old, k in zip(best, inverse.ravel().tolist(), strict=True)]
            columns = [pa.array([x[k] for x in best], pa.string()) for k in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *columns], names=[*batch.schema.names, "rule", "verdict"]
            )

    return run


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """Judge the url of every row by the longest rule that fits it.

    Returns the input with host, path, rule (host and path joined; null if none
    fits) and verdict (the rule's, else ``default``), which replace input columns
    of these names.  The host is what follows the first ``://`` up to ``/``,
    ``?`` or ``#``, with A-Z lower-cased; the path goes on to ``?`` or ``#``.
    Both are empty for a null url or one without ``://``.  Rules must fit in the
    driver's memory.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rules = list(rules)
    pages = pages.drop("host", "path", "rule", "verdict")
    known = F.coalesce(F.col("url"), F.lit(""))
    host = ascii_lower(F.regexp_extract(known, r"^(?s:.*?)://([^/?#]*)", 1)).alias("host")
    path = F.regexp_extract(known, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1).alias("path")
    split = pages.select("*", host, path)
    schema = StructType([*split.schema.fields, *StructType.fromDDL("rule string, verdict string").fields])
    lengths = sorted({len(rule.path) for rule in rules})
    depth = max((rule.host.count(".") + 1 for rule in rules), default=1)
    return split.mapInArrow(_judge(share_rules(spark, rules), lengths, depth, default), schema)
