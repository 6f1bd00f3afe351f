"""Secret detection using only DataFrame operations.

High-recall patterns generate candidates, and a random forest filters out the false positives.
"""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.documents import document_key
from tillstar.llm.secret_features import PATTERNS, find_secret_candidates, features
from tillstar.scratch import materialize, create_scratch_folder, scratch_scope


@dataclass(frozen=True)
class SecretForest:
    """A random forest whose ``trees`` are stored as SQL expressions over the features."""

    trees: tuple[str, ...]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add a ``score`` column from 0 to 1: how likely each finding is to be a real secret."""
        feature_struct = F.struct(
            *[column.alias(name) for name, column in features().items()]
        )
        mean_sql = (
            f"transform(score, f -> ({' + '.join(self.trees)}) / {len(self.trees)})[0]"
        )
        return findings.withColumn("score", F.array(feature_struct)).withColumn(
            "score", F.expr(mean_sql)
        )


def train_secret_forest(
    findings: DataFrame,
    num_trees: int = 30,
    max_depth: int = 8,
    max_findings: int = 200_000,
) -> SecretForest:
    """Train a random forest on at most ``max_findings`` labelled findings, sampled by hash.

    ``findings`` must have ``value``, the text ``before`` and ``after`` it, ``path`` and
    ``is_secret``. Null strings are treated as empty and unlabelled rows are skipped. Raises
    ``ValueError`` if there are no labelled rows.
    """
    labelled = findings.filter("is_secret IS NOT NULL").select(
        F.xxhash64("value", "before", "after", "path").alias("ticket"),
        F.col("is_secret").cast("double").alias("label"),
        F.array(*features().values()).alias("features"),
    )
    spark = findings.sparkSession
    with scratch_scope():
        sample = materialize(labelled.orderBy("ticket").limit(max_findings))
        if sample.isEmpty():
            raise ValueError("there are no labelled findings to learn from")
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=1, minInfoGain=1e-3
        )
        model_path = f"{create_scratch_folder(spark)}/forest"
        classifier.fit(sample.withColumn("features", array_to_vector("features"))).save(
            model_path
        )
        nodes = (
            spark.read.parquet(f"{model_path}/data")
            .select("treeID", "nodeData.*")
            .collect()
        )
    nodes_by_id = {(node.treeID, node.id): node for node in nodes}
    feature_names = list(features())

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes_by_id[tree_id, node_id]
        if node.leftChild < 0:
            return f"{sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1)!r}D"
        condition = f"f.{feature_names[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]!r}D"
        return f"IF({condition}, {node_to_sql(tree_id, node.leftChild)}, {node_to_sql(tree_id, node.rightChild)})"

    return SecretForest(tuple(node_to_sql(tree_id, 0) for tree_id in range(num_trees)))


def find_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: Column | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per detected secret: ``doc_id``, ``kind``, ``start``, ``end`` and ``score``.

    The full text is scanned. Offsets are in code points and ``end`` is exclusive. The secret value
    is omitted so the report can be shared. ``path`` is the document's source path, if known.

    Findings with the same start offset are deduplicated, keeping the most specific kind. Duplicate
    rows count once and null ids are preserved. Null texts, empty texts and empty input produce no
    rows.
    """
    findings = find_secret_candidates(
        docs, F.lit("") if path is None else path, [document_key()]
    )
    kind_priority = F.array_position(F.lit(list(PATTERNS)), F.col("kind"))
    return (
        forest.score(findings)
        .withColumn(
            "secret", F.expr(f"filter(array(score), each -> each >= {threshold})")
        )
        .select("key", "kind", "start", "end", F.explode("secret").alias("score"))
        .groupBy("key", "start")
        .agg(F.min(F.struct(kind_priority, "kind", "end", "score")).alias("best"))
        .select("key.doc_id", "best.kind", "start", "best.end", "best.score")
    )
