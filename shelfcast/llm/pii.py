"""PII detection and redaction using gradient boosting over candidate spans.

High-recall generators propose spans, which may overlap. Well-formed email addresses, IPv4
addresses, card numbers and international phone numbers are always accepted. Boosted trees score all
other candidates by format and context against calibrated thresholds. Texts are never shuffled.
"""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from shelfcast.llm.batches import make_batch_udf
from shelfcast.llm.pii_candidates import KINDS, Span, extract_span_features, propose
from shelfcast.llm.pii_examples import generate_synthetic_examples
from shelfcast.llm.trees import BoostedTrees, sigmoid

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, certain: boolean, chance: double>>"
SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "certain": pa.bool_(),
    "chance": pa.float64(),
}
# Every Nth labelled text is held out from training and used for calibration.
CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with Platt scaling coefficients (slope, intercept) and a threshold per PII kind."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    @classmethod
    def fit(cls, labelled: DataFrame, max_rows: int = 20_000, precision: float = 0.97):
        """Train on at most `max_rows` rows of `text` and labelled `spans` (kind, start, end)."""
        rows = labelled.select("text", "spans").dropna()
        rows = rows.orderBy(xxhash64("text", "spans")).limit(max_rows).collect()
        spans = (
            [Span(s["kind"], s["start"], s["end"]) for s in row.spans if s]
            for row in rows
        )
        return cls.from_examples(zip((row.text for row in rows), spans), precision)

    @classmethod
    def from_examples(
        cls,
        examples: Iterable[tuple[str, Sequence[Span]]] | None = None,
        precision: float = 0.97,
    ) -> "PiiModel":
        """Train on (text, spans) pairs, using synthetic examples by default.

        Each kind gets the lowest threshold of at least 0.5 that reaches `precision` on held-out texts.
        """
        examples = list(generate_synthetic_examples() if examples is None else examples)
        candidates = [
            (
                extract_span_features(text, span),
                span in examples[row][1],
                span.kind,
                row,
            )
            for row, text, spans in propose(
                pa.array([text for text, _ in examples], pa.string())
            )
            for span in _unresolved_candidates(text, spans)
        ]
        if not candidates:
            raise ValueError("the labelled texts hold no candidates to learn from")
        features, labels, kinds, rows = map(np.array, zip(*candidates))
        is_holdout = rows % CALIBRATION_STRIDE == 0
        trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout], depth=4)
        margins, labels, kinds = (
            trees.margins(features[is_holdout]),
            labels[is_holdout],
            kinds[is_holdout],
        )
        calibration = _platt_scaling(margins, labels)
        probs = sigmoid(np.polyval(calibration, margins))
        thresholds = {
            kind: _select_threshold(
                probs[kinds == kind], labels[kinds == kind], precision
            )
            for kind in KINDS
        }
        return cls(trees, calibration, thresholds)

    def spans(self, texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        for row, _, spans in self._select(texts):
            spans_by_row[row] = spans
        return pa.array(spans_by_row, pa.list_(pa.struct(SPAN_FIELDS)))

    def redactions(self, texts: pa.Array) -> pa.Array:
        """Return each text with its PII spans redacted, or null if it has no candidates."""
        redacted = [None] * len(texts)
        for row, text, spans in self._select(texts):
            segments, cursor = [], 0
            for kind, start, end, *_ in spans:
                if start >= cursor:
                    segments += (text[cursor:start], f"[{kind.upper()}]")
                cursor = max(cursor, end)
            redacted[row] = "".join([*segments, text[cursor:]])
        return pa.array(redacted, pa.string())

    def _select(self, texts: pa.Array) -> Iterable[tuple[int, str, list[tuple]]]:
        """Select `certain` spans, then non-overlapping ones that meet their threshold, likeliest first."""
        for row, text, spans in propose(texts):
            selected = [
                (*astuple(span), True, 1.0)
                for span, is_certain in spans.items()
                if is_certain
            ]
            if unresolved := _unresolved_candidates(text, spans):
                features = np.array(
                    [extract_span_features(text, span) for span in unresolved]
                )
                probs = sigmoid(
                    np.polyval(self.calibration, self.trees.margins(features))
                )
                covered = _certain_span_mask(text, spans)
                for prob, span in sorted(zip(probs.tolist(), unresolved), reverse=True):
                    span_mask = covered[span.start : span.end]
                    if prob >= self.thresholds[span.kind] and not span_mask.any():
                        selected.append((*astuple(span), False, prob))
                        span_mask[:] = True
            yield row, text, sorted(
                selected, key=lambda span: (span[1], KINDS.index(span[0]))
            )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a `pii` column with the PII spans in the full `text`, ordered by start and then kind.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and is either `certain` or
    has the model's probability in `chance`. Only `certain` spans of different kinds may overlap.
    Null and empty texts have no spans. Rows are scanned independently, including duplicates.
    Empty input gives an empty result.
    """
    spans_udf = make_batch_udf(docs.sparkSession, model.spans, SPANS_TYPE)
    return docs.withColumn("pii", spans_udf("text"))


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each `find_pii` span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and take the first span's kind. Other text and nulls are preserved.
    """
    redact_udf = make_batch_udf(docs.sparkSession, model.redactions, "string")
    return docs.withColumn("text", coalesce(redact_udf("text"), "text"))


def _certain_span_mask(text: str, spans: dict[Span, bool]) -> np.ndarray:
    """Return a boolean mask of the characters covered by spans marked certain."""
    covered = np.zeros(len(text), bool)
    for span, is_certain in spans.items():
        covered[span.start : span.end] |= is_certain
    return covered


def _unresolved_candidates(text: str, spans: dict[Span, bool]) -> list[Span]:
    """Return the candidates that do not overlap any span marked certain."""
    covered = _certain_span_mask(text, spans)
    return [span for span in spans if not covered[span.start : span.end].any()]


def _platt_scaling(
    margins: np.ndarray, labels: np.ndarray, n_iter: int = 60
) -> np.ndarray:
    """Fit a logistic slope and intercept, weakly regularized toward the identity transform."""
    features = np.column_stack([margins, np.ones(len(margins))])
    identity_coefs = np.array([1.0, 0.0])
    coefs = identity_coefs.copy()
    for _ in range(n_iter):
        probs = sigmoid(features @ coefs)
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + coefs - identity_coefs
        )
        coefs -= np.clip(step, -0.1, 0.1)
    return coefs


def _select_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    for threshold in (0.5, *np.unique(probs[probs > 0.5])):
        selected = labels[probs >= threshold]
        if selected.sum() >= precision * len(selected):
            return float(threshold)
    return 1.0
