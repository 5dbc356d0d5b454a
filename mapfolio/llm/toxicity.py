"""Score toxicity with a weighted clause grammar whose lexicon and weights are learnt from labels.

A matched clause's log-odds are those of its strongest insult plus the weights on its path through
the grammar. Negation and reported speech then scale the probability, so no word can outweigh them.
A document is toxic if any of its clauses is, so clause probabilities are combined with noisy-OR.

The lexicon contains words and *stems*, which end in a hyphen and match all their inflected forms.
Stems pool the evidence of forms too rare to learn individually, and generalize to unseen forms.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from mapfolio.kernels.arrays import list_offsets
from mapfolio.llm.batches import sliced_udf, split_batches
from mapfolio.llm.clause_grammar import (
    INSULTS,
    PRIOR_WEIGHTS,
    MILD_INSULTS,
    MITIGATING_FEATURES,
    LEXICON,
    ClauseGrammar,
    TokenKind,
)
from mapfolio.llm.corpus import MAX_EXAMPLES, sample_labelled_documents
from mapfolio.operators.skew import first_per_key, lookup_join
from mapfolio.runtime import reliable_checkpoint

# Family-wise error rate for classifying a benign word as an insult from counts alone. This is the
# strictest conventional level, since a false positive penalizes every clean document containing it.
SIGNIFICANCE = 0.001
# Minimum stem length, maximum suffix length, and minimum number of toxic forms per stem.
SHORTEST_STEM = 3
LONGEST_ENDING = 4
FEWEST_FORMS = 5
# A learnt insult may have benign uses, so it gets three extra trainable weights: a bias, one for
# being the only insult in its text, and one for log10 of that text's words per insult.
UNTRAINED_WEIGHTS = PRIOR_WEIGHTS | {"learnt": 0.0, "alone": 0.0, "diluted": 0.0}

_CLAUSE_ENDS = ".!?;\n"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}]++(?:'\p{{L}}++)?|[,:{_CLAUSE_ENDS}]"
_SHINGLE_WORDS = 5
_STEM_MARKER = "-"
# Prior (toxic, clean) pseudo-counts for a listed insult, for a mild insult or any other word, and
# for a document with no match.
_LISTED_PRIOR = (2.0, 1.0)
_LEARNT_PRIOR = (0.5, 1.5)
_UNMATCHED_PRIOR = (1.0, 49.0)
_PRIOR_STRENGTH, _FIT_STEPS = 0.25, 200
_PRIORS = dict.fromkeys(INSULTS.split(), _LISTED_PRIOR)
_PRIORS |= dict.fromkeys(MILD_INSULTS.split(), _LEARNT_PRIOR)
_MITIGATING_MASK = np.isin(list(UNTRAINED_WEIGHTS), MITIGATING_FEATURES)


def _log_odds(num_toxic: float, num_clean: float, prior: tuple[float, float]) -> float:
    return log((num_toxic + prior[0]) / (num_clean + prior[1]))


def _hazard(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to the hazard ``-log(P(not toxic))``, which is additive under noisy-OR."""
    return np.logaddexp(0, log_odds)


def _clause_hazards(
    insult_logits: np.ndarray, features: np.ndarray, weights: np.ndarray
) -> tuple:
    """Return each matched clause's hazard and its gradient with respect to the weights."""
    base_p_clean = np.exp(
        -_hazard(insult_logits + features @ (weights * ~_MITIGATING_MASK))
    )
    scale = np.exp(-features @ (_hazard(-weights) * _MITIGATING_MASK))
    p_toxic = scale * (1 - base_p_clean)
    p_clean = 1 - scale + scale * base_p_clean
    log_prob_grads = np.where(
        _MITIGATING_MASK, np.exp(-_hazard(weights)), base_p_clean[:, None]
    )
    return -np.log(p_clean), (p_toxic / p_clean)[:, None] * log_prob_grads * features


def _prior_insult_weights() -> dict[str, float]:
    return {word: _log_odds(0, 0, prior) for word, prior in _PRIORS.items()}


def tokens(text: Column) -> Column:
    """Tokenize text into lowercase words and clause punctuation."""
    normalized = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("’"), F.lit("'"))
    return F.regexp_extract_all(normalized, F.lit(_TOKEN_PATTERN), 0)


def _word_and_stems(word: Column) -> Column:
    """Return a word's candidate lexicon entries: its stems and the word itself."""
    stems = F.array(
        *(F.left(word, F.length(word) - n) for n in range(LONGEST_ENDING + 1))
    )
    valid_stems = F.filter(stems, lambda stem: F.length(stem) >= SHORTEST_STEM)
    return F.array_append(
        F.transform(valid_stems, lambda stem: F.concat(stem, F.lit(_STEM_MARKER))), word
    )


def _look_up(words: pa.Array, lexicon: pa.Array) -> np.ndarray:
    """Return each word's index in ``lexicon``, falling back to its longest stem and then to -1."""
    encoded = words.dictionary_encode()
    indices = pc.index_in(encoded.dictionary, lexicon)
    stems = encoded.dictionary
    for _ in range(LONGEST_ENDING + 1):
        stem_keys = pc.binary_join_element_wise(stems, _STEM_MARKER, "")
        indices = pc.coalesce(indices, pc.index_in(stem_keys, lexicon))
        stems = pc.utf8_slice_codeunits(stems, 0, -1)
    return indices.fill_null(-1).take(encoded.indices).to_numpy()


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds for insults, grammar arcs, and documents with no matching clause.

    The defaults are an untrained model for English.
    """

    insults: Mapping[str, float] = field(default_factory=_prior_insult_weights)
    weights: Mapping[str, float] = field(default_factory=UNTRAINED_WEIGHTS.copy)
    unmatched: float = _log_odds(0, 0, _UNMATCHED_PRIOR)
    grammar: ClauseGrammar = field(
        default_factory=ClauseGrammar, repr=False, compare=False
    )

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score as unmatched.

        Scoring a text takes about 20 times its size in memory.
        """
        weights = np.array([self.weights[name] for name in UNTRAINED_WEIGHTS])

        def score_batch(texts: pa.ListArray) -> pa.Array:
            rows, logits, features = self.clauses(texts)
            hazards = np.bincount(
                rows, _clause_hazards(logits, features, weights)[0], len(texts)
            )
            return pa.array(-np.expm1(-hazards - _hazard(self.unmatched)))

        return sliced_udf(score_batch, "double")(tokens(text))

    def clauses(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each matched clause's row index, highest insult log-odds, and feature vector."""
        lexicon = dict.fromkeys(self.insults, TokenKind.INSULT) | dict.fromkeys(
            _CLAUSE_ENDS, TokenKind.END
        )
        for kind in LEXICON.keys() - {TokenKind.INSULT}:
            lexicon |= dict.fromkeys(LEXICON[kind].split(), kind)
        entry_ids = _look_up(texts.flatten(), pa.array(lexicon.keys()))
        kinds = np.array([*lexicon.values(), TokenKind.OTHER], np.int8)[entry_ids]
        logits = np.array(
            [self.insults.get(word, -np.inf) for word in [*lexicon, None]]
        )
        offsets = list_offsets(texts)
        clause_offsets = np.union1d(offsets, np.flatnonzero(kinds == TokenKind.END) + 1)
        # The grammar only accepts clauses with an insult or violence token, so skip the rest.
        triggers = np.flatnonzero(
            (kinds == TokenKind.INSULT) | (kinds == TokenKind.VIOLENCE)
        )
        matches = []
        for clause in np.unique(np.searchsorted(clause_offsets, triggers, "right")):
            span = slice(clause_offsets[clause - 1], clause_offsets[clause])
            if path := self.grammar.match(
                kinds[span][kinds[span] != TokenKind.END].tolist()
            ):
                strongest = entry_ids[span][logits[entry_ids[span]].argmax()]
                matches.append([span.start, strongest, *map(path.count, PRIOR_WEIGHTS)])
        starts, strongest, *arc_counts = (
            np.array(matches, int).reshape(-1, 2 + len(PRIOR_WEIGHTS)).T
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        has_insult = dict(zip(PRIOR_WEIGHTS, arc_counts))["insult"] > 0
        is_learnt = (
            has_insult & ~np.isin([*lexicon, ""], [*_prior_insult_weights()])[strongest]
        )
        num_insults = np.diff(
            np.searchsorted(np.flatnonzero(kinds == TokenKind.INSULT), offsets)
        )[rows]
        doc_features = num_insults == 1, np.log10(
            np.diff(offsets)[rows] / np.maximum(num_insults, 1)
        )
        features = np.stack(
            [*arc_counts, is_learnt, *(is_learnt * x for x in doc_features)], axis=1
        )
        return rows, np.where(has_insult, logits[strongest], 0.0), features


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Filter ``docs`` to the rows with a toxicity score below ``threshold``."""
    return docs.filter(model.score(F.col("text")) < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` labelled documents. With none, it stays untrained."""
    sample = sample_labelled_documents(docs, labels, label, max_examples)
    examples = _drop_near_duplicates(
        sample.select("doc_id", "label", tokens(sample.text).alias("words"))
    )
    label_by_id = dict(examples.select("doc_id", "label").collect())
    return _fit_weights(
        ToxicityModel(_learn_insult_lexicon(examples, label_by_id)),
        examples,
        label_by_id,
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate examples that share a label and their minimum or maximum shingle hash.

    Otherwise, rare words in a heavily duplicated toxic text would look like insults.
    """
    positions = F.sequence(
        F.lit(1), F.greatest(F.size("words") - _SHINGLE_WORDS + 1, F.lit(1))
    )
    hashes = F.transform(
        positions, lambda pos: F.xxhash64(F.slice("words", pos, _SHINGLE_WORDS))
    )
    min_max = F.array(F.array_min("sketch"), F.array_max("sketch"))
    sketched = reliable_checkpoint(
        examples.withColumn("sketch", hashes).withColumn("sketch", min_max)
    )
    dedup_keys = sketched.select("doc_id", "label", F.posexplode("sketch"))
    first_ids = dedup_keys.groupBy("label", "pos", "col").agg(
        F.min("doc_id").alias("doc_id")
    )
    canonical_ids = reliable_checkpoint(
        first_ids.groupBy("doc_id").count().filter("count = 2")
    )
    return sketched.join(F.broadcast(canonical_ids), "doc_id", "left_semi").drop(
        "sketch"
    )


def _learn_insult_lexicon(
    examples: DataFrame, label_by_id: Mapping[int, int]
) -> dict[str, float]:
    """Estimate log-odds for the listed words and for words and stems that predict toxicity.

    Among n words, about one reaches a log-likelihood ratio of log n by chance. That is the
    threshold for an entry covering otherwise uncovered toxic examples; any other entry must be
    statistically significant, so no threshold needs tuning. Only selected entries and remaining
    candidates are collected to the driver.
    """
    if not label_by_id:
        return _prior_insult_weights()
    doc_words = examples.select(
        "doc_id", "label", F.explode(F.array_distinct("words")).alias("word")
    )
    count_aggs = F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    word_counts = reliable_checkpoint(doc_words.groupBy("word").agg(*count_aggs))
    base_rate = sum(label_by_id.values()) / len(label_by_id)
    scored = reliable_checkpoint(
        _select_best_stems(_score_candidates(word_counts, base_rate))
    )
    threshold = log(word_counts.count() + 2)
    is_accepted = F.col("word").isin(*_PRIORS) | (
        F.col("evidence") >= threshold - log(SIGNIFICANCE)
    )
    selected = scored.filter(is_accepted).collect()

    toxic_terms = doc_words.filter("label = 1").withColumn(
        "word", F.explode(_word_and_stems(F.col("word")))
    )
    matches = reliable_checkpoint(lookup_join(toxic_terms, scored, ["word"]))
    covered_ids = matches.filter(is_accepted).select("doc_id").distinct()
    # Safe to broadcast because this side is bounded by the sample size.
    uncovered_matches = matches.join(F.broadcast(covered_ids), "doc_id", "left_anti")
    doc_ids = F.sort_array(F.collect_set("doc_id")).alias("holders")
    coverage = uncovered_matches.groupBy(*scored.columns).agg(doc_ids)
    # Among entries that cover the same examples, only the highest-scoring one can be selected.
    candidates = first_per_key(
        coverage, ["holders"], [F.desc("evidence"), "word"]
    ).collect()
    num_uncovered = sum(label_by_id.values()) - covered_ids.count()
    selected += _greedy_select_entries(
        sorted(candidates), num_uncovered, label_by_id, threshold
    )
    learnt_weights = {
        row.word: _log_odds(row.toxic, row.clean, _PRIORS.get(row.word, _LEARNT_PRIOR))
        for row in sorted(selected)
    }
    return _prior_insult_weights() | learnt_weights


def _score_candidates(word_counts: DataFrame, base_rate: float) -> DataFrame:
    """Return the listed words and mostly toxic entries, with their counts and ``evidence``.

    ``evidence`` is the log-likelihood ratio of an entry's own toxic rate against ``base_rate``.
    """
    toxic = F.col("toxic")
    clean = F.col("clean")
    word = F.col("word")
    totals = word_counts.withColumn("word", F.explode(_word_and_stems(word))).groupBy(
        word
    )
    totals = totals.agg(
        F.sum(toxic).alias("toxic"),
        F.sum(clean).alias("clean"),
        F.count_if(toxic > clean).alias("toxic_forms"),
        F.count_if(toxic <= clean).alias("clean_forms"),
    )
    # Count distinct forms too, so one frequent insult cannot flag benign words that share its stem.
    has_toxic_forms = F.expr(
        f"toxic_forms >= greatest({FEWEST_FORMS}, 2 * clean_forms)"
    )
    is_candidate = (
        (toxic >= 2)
        & (toxic >= 2 * clean)
        & (has_toxic_forms | ~word.endswith(_STEM_MARKER))
    )
    rate = toxic / (toxic + clean)
    clean_llr = F.when(
        clean > 0, clean * F.log((1 - rate) / (1 - base_rate))
    ).otherwise(0)
    llr = F.when(
        rate > base_rate, toxic * F.log(rate / base_rate) + clean_llr
    ).otherwise(0.0)
    candidates = totals.filter(word.isin(*_PRIORS) | is_candidate)
    return reliable_checkpoint(
        candidates.select(word, toxic, clean, llr.alias("evidence"))
    )


def _select_best_stems(entries: DataFrame) -> DataFrame:
    """Keep all words. Where one stem prefixes another, keep the higher-scoring (longer on ties)."""
    word = F.col("word")
    stems = entries.filter(
        word.endswith(_STEM_MARKER) & (F.length(word) > SHORTEST_STEM + 1)
    )
    prefix_lengths = F.sequence(F.lit(SHORTEST_STEM), F.length(word) - 2)
    prefixes = F.transform(
        prefix_lengths, lambda n: F.concat(F.left(word, n), F.lit(_STEM_MARKER))
    )
    prefix_scores = entries.select(
        word.alias("shorter"), F.col("evidence").alias("rival")
    )
    pairs = stems.withColumn("shorter", F.explode(prefixes)).join(
        prefix_scores, "shorter"
    )
    stem_to_drop = F.when(F.col("rival") > F.col("evidence"), word).otherwise(
        F.col("shorter")
    )
    return entries.join(pairs.select(stem_to_drop.alias("word")), "word", "left_anti")


def _greedy_select_entries(
    entries: list[Row],
    num_uncovered: int,
    label_by_id: Mapping[int, int],
    threshold: float,
) -> list[Row]:
    """Greedily cover the remaining toxic examples until no entry's gain reaches ``threshold``."""
    base_rate = sum(label_by_id.values()) / len(label_by_id)
    num_clean = len(label_by_id) - sum(label_by_id.values())
    candidates, selected = [(entry, set(entry.holders)) for entry in entries], []
    while candidates:
        # An uncovered toxic example has a higher surprisal than it would under the base rate.
        excess_surprisal = log(base_rate * (num_uncovered + num_clean) / num_uncovered)
        gains = [
            entry.evidence + len(ids) * excess_surprisal for entry, ids in candidates
        ]
        if max(gains) < threshold:
            break
        best, covered = candidates[gains.index(max(gains))]
        selected.append(best)
        num_uncovered -= len(covered)
        candidates = [
            (entry, remaining)
            for entry, ids in candidates
            if (remaining := ids - covered)
        ]
    return selected


def _fit_weights(
    model: ToxicityModel, examples: DataFrame, label_by_id: Mapping[int, int]
) -> ToxicityModel:
    """Fit the weights to the labels with AdaGrad, regularizing them towards their priors.

    Grammar arc weights are fitted first, so the other weights only model the residual.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "words"):
            rows, logits, features = model.clauses(batch["words"])
            yield pa.record_batch(
                [batch["doc_id"].take(rows), logits, *features.T], col_names
            )

    col_names = ["doc_id", "lexical", *UNTRAINED_WEIGHTS]
    schema = ", ".join(["doc_id long", *(f"{name} double" for name in col_names[1:])])
    clauses = (
        examples.mapInArrow(extract_features, schema)
        .groupBy(*col_names)
        .count()
        .toArrow()
    )
    doc_ids, logits, *features, counts = (
        column.to_numpy()
        for column in clauses.sort_by([(name, "ascending") for name in col_names])
    )
    matched_ids, rows = np.unique(doc_ids, return_inverse=True)
    features, is_toxic = np.stack(features, 1), np.array(
        [label_by_id[doc_id] for doc_id in matched_ids.tolist()], bool
    )
    num_missed = sum(label_by_id.values()) - is_toxic.sum()
    unmatched_logit = _log_odds(
        num_missed, len(label_by_id) - len(matched_ids) - num_missed, _UNMATCHED_PRIOR
    )

    prior = np.array(list(UNTRAINED_WEIGHTS.values()))
    weights = prior.copy()
    sum_sq_grads = np.ones(len(prior))
    grammar_mask = np.arange(len(prior)) < len(PRIOR_WEIGHTS)
    for trainable in [grammar_mask] * _FIT_STEPS + [~grammar_mask] * _FIT_STEPS:
        clause_hazards, clause_grads = _clause_hazards(logits, features, weights)
        hazards = np.bincount(
            rows, counts * clause_hazards, len(matched_ids)
        ) + _hazard(unmatched_logit)
        loglik_grads = np.where(is_toxic, np.exp(-hazards) / -np.expm1(-hazards), -1)[
            rows
        ]
        gradient = trainable * (
            (loglik_grads * counts) @ clause_grads - _PRIOR_STRENGTH * (weights - prior)
        )
        sum_sq_grads += gradient**2
        weights += gradient / np.sqrt(sum_sq_grads)
    fitted_weights = dict(zip(UNTRAINED_WEIGHTS, weights.tolist()))
    return replace(model, weights=fitted_weights, unmatched=unmatched_logit)
