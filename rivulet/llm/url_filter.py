"""URL rules looked up in a sorted array of digests.

A rule is a host and the start of a path, such as ``example.org/shop/``. Its 64-bit
hash goes into a sorted array, its text into a second one. Both are one file, which
each worker maps into memory, so that workers of a machine share its pages. A URL is
tried under each of its parent hosts with each path length that rules have; a hit
counts only if the stored text is the same.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end; A to Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def digest_file(rules: Iterable[str]) -> bytes:
    """Count, sorted hashes, text offsets and texts of the distinct rules.

    Rules of equal hash stand side by side.
    """
    keyed = sorted((xxhash.xxh3_64_intdigest(r), r) for r in {r.encode() for r in rules})
    keys = np.array([k for k, _ in keyed], np.uint64)
    ends = np.cumsum([0, *[len(r) for _, r in keyed]], dtype=np.uint64)
    return np.uint64(len(keyed)).tobytes() + keys.tobytes() + ends.tobytes() + b"".join(r for _, r in keyed)


class DigestArray:
    """A digest file, mapped into memory."""

    def __init__(self, path: str):
        n = int(np.fromfile(path, np.uint64, 1)[0])
        self.keys = np.memmap(path, np.uint64, "r", 8, (n,)) if n else np.zeros(0, np.uint64)
        self.ends = np.memmap(path, np.uint64, "r", 8 + 8 * n, (n + 1,))
        self.texts = np.memmap(path, np.uint8, "r") if n else np.zeros(0, np.uint8)
        self.start = 16 + 16 * n

    def find(self, candidates: list[bytes]) -> np.ndarray:
        """True where a candidate is a stored rule."""
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, candidates), np.uint64, len(candidates))
        first, last = np.searchsorted(self.keys, hashes), np.searchsorted(self.keys, hashes, "right")
        found = np.zeros(len(candidates), bool)
        for i in np.flatnonzero(last > first):
            found[i] = any(self.text(k) == candidates[i] for k in range(first[i], last[i]))
        return found

    def text(self, k: int) -> bytes:
        return self.texts[self.start + int(self.ends[k]): self.start + int(self.ends[k + 1])].tobytes()


def share_file(spark: SparkSession, content: bytes) -> str:
    """Put a file into the cluster's shared folder and send it to every executor."""
    name = f"url-rules-{uuid.uuid4().hex}.bin"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/rivulet/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def candidates(host: str, path: str, lengths: list[int]) -> list[bytes]:
    """What a rule may look like that fits the URL, longest first."""
    parents, rest = [host], host
    while "." in rest:
        rest = rest.partition(".")[2]
        parents.append(rest)
    fits = {f"{p}{path[:n]}".encode() for p in parents for n in lengths if n <= len(path)}
    return sorted(fits, key=lambda r: (-len(r), r))


def match_urls(urls: DataFrame, rules: Mapping[str, str], url: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with host, path, the longest rule that fits (or null) and its verdict.

    ``rules`` maps rules to verdicts; URLs that none fits get ``default``. A rule
    fits its host and all subdomains if the URL's path starts with the rule's. A null
    URL has an empty host and path, which only an empty rule would fit. Every row stays. The rules must fit into the
    driver's memory, as a list of blocked sites does.
    """
    spark = urls.sparkSession
    lengths = sorted({len(r) - r.index("/") if "/" in r else 0 for r in rules})
    name = share_file(spark, digest_file(rules))
    opened: dict[str, DigestArray] = {}

    def longest(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        if name not in opened:
            opened[name] = DigestArray(SparkFiles.get(name))
        tried = [candidates(h, p, lengths) for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)]
        hits = iter(opened[name].find([c for some in tried for c in some]).tolist())
        best = []
        for some in tried:
            fits = [c for c, hit in zip(some, [next(hits) for _ in some], strict=True) if hit]
            best.append(fits[0].decode() if fits else None)
        return pa.array(best, pa.string())

    longest.__annotations__ = {"hosts": pa.Array, "paths": pa.Array, "return": pa.Array}
    address = urls[url]
    kept = urls.withColumns({"host": url_host(address), "path": url_path(address)})
    ruled = kept.withColumn("rule", F.arrow_udf(longest, "string")(F.col("host"), F.col("path")))
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    verdict = F.coalesce(F.try_element_at(by_rule, F.col("rule")), F.lit(default)) if rules else F.lit(default)
    return ruled.withColumn("verdict", verdict)
