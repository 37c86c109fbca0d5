"""A whole run described by one file: sources, Silver steps, joins and Gold metrics.

The file is YAML or JSON, in any place that Spark can read::

    datasets:
      borrowers: {path: raw/borrowers, format: xlsx, not_null: [client_id]}
      loans:
        path: raw/loans
        format: csv
        options: {header: "true"}
        schema: credit_id string, client_id string, amount decimal(18,2)
        silver:
          steps: [standardize_strings]
          columns: {start_date: [trim, {date: [dd-MM-yyyy, yyyy-MM-dd]}]}
    rule_book: {path: config/rule_book}
    gold:
      root: borrowers
      group_by: [client_id, client_name]
      per_root_row: true
      joins:
        - {left: borrowers, right: loans, on: client_id}
      metrics:
        - {name: total_credit_exposure, type: sum, table: loans, column: amount}

Paths without a leading ``/`` or a scheme lie below the file's folder.  A dataset without a schema has the
declared one of its name.  ``on`` is one column or a pair, left first; ``as`` names a joined table and
``other_than`` leaves out its rows that belong to the root row itself (see ``operators.join_tree``).  An entry
that is not known is an error, found before anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from creditlake.layers.context import RunContext
from creditlake.layers.pipeline import SilverSpec, SourceSpec, run
from creditlake.layers.silver import DEFAULT_STEPS, TRANSFORMS
from creditlake.operators.exposure import GoldMetric
from creditlake.operators.join_tree import Join, JoinTree
from creditlake.operators.quality import Rule, rules_from_table
from creditlake.schemas import RULE_BOOK, TABLE_SCHEMAS
from creditlake.sources.formats import read_files


class ConfigurationError(ValueError):
    """A configuration that names something unknown or lacks something."""


@dataclass(frozen=True)
class RunConfiguration:
    sources: Mapping[str, SourceSpec]
    silver: Mapping[str, SilverSpec]
    not_null: Mapping[str, tuple[str, ...]]
    rule_book: SourceSpec | None = None
    tree: JoinTree | None = None

    def rules(self, spark: SparkSession) -> list[Rule]:
        if self.rule_book is None:
            return []
        book = self.rule_book
        return rules_from_table(read_files(spark, book.path, book.fmt, book.schema or RULE_BOOK, book.options))


def _only(given: Mapping, where: str, *known: str, needs: tuple[str, ...] = ()) -> None:
    if unknown := sorted(set(given) - set(known)):
        raise ConfigurationError(f"{where}: unknown entries {unknown}")
    if missing := [k for k in needs if k not in given]:
        raise ConfigurationError(f"{where}: {', '.join(missing)} missing")


def _source(name: str, given: Mapping, folder: str) -> SourceSpec:
    path, schema = str(given["path"]), given.get("schema")
    if not path.startswith("/") and ":/" not in path:
        path = f"{folder}/{path}"
    if schema is None and name not in TABLE_SCHEMAS:
        raise ConfigurationError(f"dataset {name}: no schema is declared for this name, so it needs one")
    options = {str(k): str(v).lower() if isinstance(v, bool) else str(v) for k, v in given.get("options", {}).items()}
    fmt = {"excel": "xlsx"}.get(given.get("format", "parquet"), given.get("format", "parquet"))
    return SourceSpec(path, fmt, options, T.StructType.fromDDL(schema) if schema else None, bool(given.get("changing", False)))


def _pair(on: str | list) -> tuple[str, str]:
    return (on, on) if isinstance(on, str) else (str(on[0]), str(on[1]))


def gold_tree(given: Mapping) -> JoinTree:
    """The joins and metrics of a configuration's ``gold`` entry."""
    _only(given, "gold", "root", "group_by", "joins", "metrics", "per_root_row", "distinct", needs=("root", "group_by", "metrics"))
    joins, metrics = [], []
    for j in given.get("joins", ()):
        j = {"on" if k is True else k: v for k, v in j.items()}  # YAML takes a bare ``on`` for true
        _only(j, "gold join", "left", "right", "on", "as", "other_than", needs=("left", "right", "on"))
        joins.append(Join(j["left"], j["right"], _pair(j["on"]), j.get("as", ""), j.get("other_than")))
    for m in given["metrics"]:
        _only(m, "gold metric", "name", "type", "table", "column", needs=("name", "table", "column"))
        metrics.append(GoldMetric(m["name"], m["table"], m["column"], m.get("type", "sum")))
    return JoinTree(given["root"], tuple(given["group_by"]), tuple(joins), tuple(metrics), bool(given.get("per_root_row", False)), tuple(given.get("distinct", ())))


def parse(given: Mapping, folder: str) -> RunConfiguration:
    """The run that ``given`` describes; paths are taken from ``folder``."""
    _only(given, "configuration", "datasets", "rule_book", "gold", needs=("datasets",))
    sources, silver, not_null = {}, {}, {}
    for name, d in given["datasets"].items():
        _only(d, f"dataset {name}", "path", "format", "options", "schema", "changing", "silver", "not_null", needs=("path",))
        steps = d.get("silver", {})
        _only(steps, f"dataset {name}, silver", "steps", "columns", "key")
        if unknown := [s for s in steps.get("steps", ()) if s not in TRANSFORMS]:
            raise ConfigurationError(f"dataset {name}: unknown Silver transforms {unknown}")
        sources[name] = _source(name, d, folder)
        silver[name] = SilverSpec(tuple(steps.get("steps", DEFAULT_STEPS)), steps.get("columns", {}), steps.get("key"))
        not_null[name] = tuple(d.get("not_null", ()))
    book = given.get("rule_book")
    tree = gold_tree(given["gold"]) if "gold" in given else None
    if tree:
        columns = {n: (s.schema or TABLE_SCHEMAS[n]).names for n, s in sources.items()}
        # The client's name is made from borrower columns when Gold is built.
        columns[tree.root] = [*columns.get(tree.root, ()), "client_name"]
        try:
            tree.check(columns)
        except ValueError as e:
            raise ConfigurationError(f"gold: {e}") from e
    return RunConfiguration(sources, silver, not_null, _source("rule_book", book, folder) if book else None, tree)


def read_configuration(spark: SparkSession, path: str) -> RunConfiguration:
    """Read the file at ``path``: JSON if it ends in ``.json``, else YAML."""
    text = spark.read.text(path, wholetext=True).first()[0]
    if path.endswith(".json"):
        import json

        given = json.loads(text)
    else:
        import yaml

        given = yaml.safe_load(text)
    return parse(given, path.rpartition("/")[0] or ".")


def run_configured(spark: SparkSession, ctx: RunContext, configuration: RunConfiguration) -> DataFrame:
    """Run (or resume) what ``configuration`` describes; return the Gold table."""
    c = configuration
    return run(spark, ctx, c.sources, c.rules(spark), c.not_null, silver_specs=c.silver, tree=c.tree)
