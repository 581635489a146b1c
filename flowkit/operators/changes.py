"""A table with numbered versions: update, delete, merge, time travel and restore.

The rows lie in plain Parquet folders, one per partition value, and a version is a
list of such folders.  A change writes new folders for the partition values that it
touches, and the next version lists them in place of the old ones:

* ``data/_version=N``: the folders written by version N.  Those of version 0 belong to the
  catalog table, which also declares the columns, their comments and the partitioning.
* ``commits``: one row per version with its operation, rows affected, time and folders.
* ``rules`` and ``columns``: the table's data rules and its column order.

Reading any version is a scan of its folders, without a join or shuffle.  A change costs a
pass over the partition values it touches.  A version exists once its commit row does; folders
of a write that failed are listed nowhere, and the next write replaces them.

Limits: one writer at a time; rules are enforced only on writes made through this class.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowkit.operators.constraints import RuleViolation, breaks, not_null_rule, require, violations
from flowkit.operators.layout import cached, rebalance
from flowkit.operators.relate import maybe_broadcast
from flowkit.sources.catalog import create_table, describe_table

COMMITS = ("version bigint, operation string, rows_affected bigint, committed_at timestamp, "
           "folders array<string>")
RULES = "name string, kind string, condition string"


class VersionedTable:
    def __init__(self, spark: SparkSession, name: str, path: str, columns: Sequence[str] | None = None):
        """Open an existing versioned table (``columns``, if known, saves reading its column order)."""
        self.spark = spark
        self.name = name
        self.path = path.rstrip("/")
        if columns is None:
            order = spark.read.schema("position int, name string").json(f"{self.path}/columns").collect()
            columns = [r.name for r in sorted(order, key=lambda r: r.position)]
        self.columns = list(columns)
        declared = spark.table(name).schema
        self.schema = StructType([declared[c] for c in self.columns])
        self._commit_rows: list[Row] | None = None
        self._rule_rows: list[tuple[str, str, str]] | None = None
        self.partition_by = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]

    # --- layout -------------------------------------------------------------------

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def commits_path(self) -> str:
        return f"{self.path}/commits"

    @property
    def rules_path(self) -> str:
        return f"{self.path}/rules"

    @classmethod
    def create(cls, spark: SparkSession, name: str, path: str, schema: StructType,
               partition_by: Sequence[str] = (), comments: Mapping[str, str] | None = None,
               not_null: Sequence[str] = (), checks: Mapping[str, str] | None = None) -> "VersionedTable":
        """Create an empty versioned table with column comments and rules."""
        path = path.rstrip("/")
        create_table(spark, name, schema, partition_by, f"{path}/data/_version=0", comments)
        order = [(i, f.name) for i, f in enumerate(schema.fields)]
        spark.createDataFrame(order, "position int, name string").coalesce(1).write.mode("overwrite").json(f"{path}/columns")
        table = cls(spark, name, path, [f.name for f in schema.fields])
        rules = [(f"not_null_{c}", "not_null", not_null_rule(c)) for c in not_null]
        rules += [(n, "check", c) for n, c in (checks or {}).items()]
        table._save_rules(rules)
        spark.createDataFrame([], COMMITS).write.mode("overwrite").parquet(table.commits_path)
        table._commit_rows = []
        return table

    # --- rules ------------------------------------------------------------------------

    def _save_rules(self, rules: list[tuple[str, str, str]]) -> None:
        self.spark.createDataFrame(rules, RULES).coalesce(1).write.mode("overwrite").json(self.rules_path)
        self._rule_rows = list(rules)

    def _rules(self) -> list[tuple[str, str, str]]:
        if self._rule_rows is None:
            rows = self.spark.read.schema(RULES).json(self.rules_path).collect()
            self._rule_rows = [(r.name, r.kind, r.condition) for r in rows]
        return self._rule_rows

    def rules(self) -> dict[str, str]:
        return {n: c for n, _k, c in self._rules()}

    def not_null(self) -> list[str]:
        return [n[len("not_null_"):] for n, k, _c in self._rules() if k == "not_null"]

    def add_rule(self, name: str, condition: str) -> None:
        """Add a CHECK rule; refused if rows of the current version already break it."""
        require(self.read(), {name: condition})
        self._save_rules([r for r in self._rules() if r[0] != name] + [(name, "check", condition)])

    def drop_rule(self, name: str) -> None:
        self._save_rules([r for r in self._rules() if r[0] != name])

    # --- versions ---------------------------------------------------------------------------

    def history(self) -> DataFrame:
        """Versions, newest first: operation, rows affected and commit time."""
        commits = self.spark.read.schema(COMMITS).parquet(self.commits_path)
        return commits.drop("folders").orderBy(F.col("version").desc())

    def _commits(self) -> list[Row]:
        if self._commit_rows is None:
            self._commit_rows = self.spark.read.schema(COMMITS).parquet(self.commits_path).orderBy("version").collect()
        return self._commit_rows

    def version(self) -> int:
        c = self._commits()
        return c[-1].version if c else -1

    def version_at(self, when: dt.datetime) -> int:
        """The latest version committed at or before ``when``."""
        when = when.astimezone(dt.timezone.utc)
        at = [c.version for c in self._commits() if c.committed_at.astimezone(dt.timezone.utc) <= when]
        if not at:
            raise ValueError(f"no version of {self.name} committed at or before {when}")
        return at[-1]

    def _commit(self, version: int, operation: str, rows: int, folders: Sequence[str]) -> None:
        """Add a version; each is at least a microsecond later than the one before, so times tell them apart."""
        now = dt.datetime.now(dt.timezone.utc)  # with its zone, so Spark stores the right instant everywhere
        prev = self._commits()
        if prev:
            now = max(now, prev[-1].committed_at.astimezone(dt.timezone.utc) + dt.timedelta(microseconds=1))
        row = Row(version=version, operation=operation, rows_affected=rows, committed_at=now, folders=sorted(folders))
        self.spark.createDataFrame([row], COMMITS).coalesce(1).write.mode("append").parquet(self.commits_path)
        self._commit_rows = [*prev, row]

    # --- reading -----------------------------------------------------------------------------

    def folders(self, version: int | None = None) -> list[str]:
        """The folders that hold a version's rows, the current one's by default."""
        current = self.version()
        v = current if version is None else version
        if v < 0 or v > current:
            raise ValueError(f"{self.name} has no version {v}")
        return list(self._commits()[v].folders)

    def _rows(self, folders: Sequence[str], with_value: bool = False) -> DataFrame:
        """The rows in ``folders``; ``with_value`` adds the partition value's folder name (``_value``)."""
        value = F.regexp_extract("_metadata.file_path", r"/_version=\d+/(.*?)/?[^/]+$", 1)
        extra = [value.alias("_value")] if with_value else []
        if not folders:
            none = self.spark.createDataFrame([], self.schema)
            return none.withColumn("_value", F.lit("")) if with_value else none
        files = self.spark.read.schema(self.schema).option("basePath", self.data_path).parquet(
            *[f"{self.data_path}/{f}" for f in folders])
        return files.select(*self.columns, *extra)

    def read(self, version: int | None = None, as_of: dt.datetime | None = None) -> DataFrame:
        """The table as it stood at ``version`` (or at time ``as_of``); the current version by default."""
        return self._rows(self.folders(self.version_at(as_of) if as_of is not None else version))

    # --- writing ------------------------------------------------------------------------------

    def _written(self, version: int) -> tuple[int, list[str]]:
        """Row count and folders of what ``version`` has written, after testing its rows against the rules.

        If a rule is broken the version is not committed, so readers never see it.
        """
        rules = self.rules()
        tests = [F.count_if(breaks(c)).alias(f"r{i}") for i, c in enumerate(rules.values())]
        found = self._rows([f"_version={version}"], True).groupBy("_value").agg(F.count(F.lit(1)).alias("n"), *tests).collect()
        broken = {n: total for i, n in enumerate(rules) if (total := sum(r[f"r{i}"] for r in found))}
        if broken:
            raise RuleViolation(f"rows break table rules: {broken}; nothing was committed")
        # File paths are given percent-encoded.
        return sum(r.n for r in found), [f"_version={version}/{unquote(r['_value'])}".rstrip("/") for r in found]

    def _write(self, version: int, df: DataFrame, even: bool = True) -> tuple[int, list[str]]:
        """Write a version's new folders; rows read from stored folders are spread evenly already and need no shuffle."""
        rows = df.select(*self.columns)
        rows = rebalance(rows, *self.partition_by) if even else rows
        rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(f"{self.data_path}/_version={version}")
        return self._written(version)

    def _split_required(self, df: DataFrame, quarantine: str | None) -> DataFrame:
        """Send rows without a required value to ``quarantine``, if one is given; return the others."""
        if not quarantine:
            return df
        bad = F.lit(False)
        for c in self.not_null():
            bad = bad | breaks(not_null_rule(c))
        df.where(bad).write.mode("append").parquet(quarantine)
        return df.where(~bad)

    def load(self, df: DataFrame, quarantine: str | None = None) -> int:
        """Load rows as version 0.  Rows breaking a NOT NULL rule go to ``quarantine``;
        rows breaking a CHECK rule make the load fail."""
        if self.version() >= 0:
            raise ValueError(f"{self.name} is already loaded")
        good = rebalance(self._split_required(df, quarantine), *self.partition_by)
        good.select(*self.spark.table(self.name).columns).write.insertInto(self.name, overwrite=True)
        loaded, folders = self._written(0)
        self._commit(0, "WRITE", loaded, folders)
        return loaded

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema])

    def append(self, df: DataFrame, quarantine: str | None = None) -> int:
        """Add rows (columns matched by name) as a new version.

        With ``quarantine``, rows without a required value go there instead
        (as at load); otherwise any rule break refuses the whole append.
        """
        v = self._next()
        n, new = self._write(v, self._typed(self._split_required(df, quarantine)))
        self._commit(v, "WRITE", n, self.folders() + new)
        return n

    def insert_rows(self, rows: Sequence[Mapping[str, object]]) -> int:
        """Add literal rows; values are cast to the column types (ISO text becomes timestamps)."""
        text = ", ".join(f"`{c}` string" for c in self.columns)
        as_text = [{c: None if r.get(c) is None else str(r.get(c)) for c in self.columns} for r in rows]
        return self.append(self.spark.createDataFrame(as_text, text))

    def overwrite(self, df: DataFrame) -> int:
        """Replace every row by ``df`` as a new version; older versions stay readable."""
        v = self._next()
        n, new = self._write(v, self._typed(df))
        self._commit(v, "WRITE", n, new)
        return n

    def _next(self) -> int:
        v = self.version()
        if v < 0:
            raise ValueError(f"{self.name} has no version to change")
        return v + 1

    def _touched(self, matched: DataFrame) -> tuple[int, list[str], list[str]]:
        """Number of ``matched`` rows, and the current folders of their partition values and of all others."""
        counts = dict(matched.groupBy("_value").count().collect())
        values = {unquote(value) for value in counts}
        hit = [f for f in self.folders() if f.partition("/")[2] in values]
        return sum(counts.values()), hit, [f for f in self.folders() if f not in hit]

    def _rewrite(self, operation: str, where: str | Column, change) -> int:
        """Commit a version in which ``change(rows, condition)`` replaces the partition values with matching rows."""
        v = self._next()
        plain = F.lit(True) & (F.expr(where) if isinstance(where, str) else where)  # a bare NULL becomes a condition, too
        cond = F.coalesce(plain, F.lit(False))
        # A filter drops rows with a null result anyway; in its plain form the scan skips folders that cannot match.
        n, hit, rest = self._touched(self._rows(self.folders(), True).where(plain))
        new = self._write(v, change(self._rows(hit), cond), even=False)[1] if n else []
        self._commit(v, operation, n, rest + new)
        return n

    def update(self, where: str | Column, assignments: Mapping[str, Column | object]) -> int:
        """Set columns of the rows where ``where`` is true; false or null leaves a row as it is."""
        def change(rows: DataFrame, cond: Column) -> DataFrame:
            new = {c: (x if isinstance(x, Column) else F.lit(x)).cast(self.schema[c].dataType) for c, x in assignments.items()}
            return rows.withColumns({c: F.when(cond, x).otherwise(F.col(c)) for c, x in new.items()})

        return self._rewrite("UPDATE", where, change)

    def delete(self, where: str | Column) -> int:
        """Remove the rows where ``where`` is true."""
        return self._rewrite("DELETE", where, lambda rows, cond: rows.where(~cond))

    def merge(self, source: DataFrame, on: Sequence[str], update: Sequence[str],
              insert_when: str | Column | None = None) -> tuple[int, int]:
        """Merge ``source`` into the table on equal ``on`` columns (null never matches).

        A matched row takes the source's ``update`` columns; an unmatched
        source row is inserted (all columns, by name) where ``insert_when``
        holds.  Fails, committing nothing, if a target row matches several
        source rows or an inserted row breaks a rule.  Returns (updated,
        inserted).
        """
        v = self._next()
        keyed = source.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in on)))
        src = maybe_broadcast(keyed.select(*on, *[F.col(c).alias(f"_src_{c}") for c in update], F.lit(True).alias("_hit")))
        # Keys present on both sides, with their rows per partition value: a scan of the target's key columns only.
        matched = self._rows(self.folders(), True).join(src.select(*on), list(on), "left_semi").groupBy(*on, "_value").count()
        with cached(matched):
            keys = matched.select(*on).distinct()
            repeated = keyed.groupBy(*on).count().where(F.col("count") > 1).select(*on)
            if repeated.join(keys, list(on), "left_semi").limit(1).count():
                raise RuleViolation("a target row matches more than one source row; nothing was written")
            _, hit, rest = self._touched(matched)
            updated = matched.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
            taken = {c: F.when(F.col("_hit"), F.col(f"_src_{c}")).otherwise(F.col(c)) for c in update}
            changed = self._rows(hit).join(src, list(on), "left").withColumns(taken).select(*self.columns)
            new = source.join(keys, list(on), "left_anti")
            if insert_when is not None:
                cond = F.expr(insert_when) if isinstance(insert_when, str) else insert_when
                new = new.where(F.coalesce(cond, F.lit(False)))
            written, folders = self._write(v, changed.unionByName(rebalance(self._typed(new), *self.partition_by)), even=False)
            inserted = written - self._rows(hit).count()
        self._commit(v, "MERGE", updated + inserted, rest + folders)
        return updated, inserted

    def restore(self, version: int) -> int:
        """Make the table as it stood at ``version`` again, as a new version.

        The new version lists the old one's folders, so no row is written.  Rows affected are the rows
        removed plus the rows added, counted as multisets of whole rows; only folders that differ are compared.
        """
        v = self._next()
        now, old = self.folders(), self.folders(version)
        sides = [self._rows([f for f in a if f not in b]).withColumn("_n", F.lit(n)) for a, b, n in ((now, old, 1), (old, now, -1))]
        net = sides[0].unionByName(sides[1]).groupBy(*self.columns).agg(F.sum("_n").alias("_net"))
        affected = net.agg(F.coalesce(F.sum(F.abs("_net")), F.lit(0))).first()[0]
        self._commit(v, "RESTORE", affected, old)
        return affected

    # --- description ------------------------------------------------------------------------------

    def describe(self) -> DataFrame:
        """Columns with type, nullability (NOT NULL rules included), comment and partitioning."""
        return describe_table(self.spark, self.name, self.not_null())

    def check(self, df: DataFrame) -> DataFrame:
        """How many rows of ``df`` break each rule of the table."""
        return violations(df, self.rules())
