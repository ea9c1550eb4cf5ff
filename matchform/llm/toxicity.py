"""Clause-level toxicity scoring with a weighted finite-state grammar.

Tokens are mapped to labels using the lexicon for the text's detected language. Five small transducers (reported
speech, negation, targets, threats and insults) are composed into one transition table that scans each text in a single
pass. Each transducer adds marks to labels, and each mark scales the match weight by a factor. So "you are an idiot"
gets a high weight, while "you are not an idiot" and "she called him an idiot" get low weights. Clause weights are
summed to give the log odds that the text is toxic.

Mark factors and additional insult terms are learned jointly from the matching clauses in labelled documents, so
harmless negated uses of a word do not reduce its weight in abusive contexts.
"""

import itertools
import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    inline_outer,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from matchform.llm.text import iter_text_slices
from matchform.sources.scratch import scratch_scope, materialize

TOKEN_PATTERN = re.compile(r"\w+(?:'\w+)?|[.!?\n,;\"“”„«»]")

PUNCTUATION = {"line": "\n", "stop": ".!?", "pause": ",;", "quote": '"“”„«»'}

# Words by language and token kind. Unlisted words default to the kind "word"; those listed under "word" are stop words
# used for language detection.
GRAMMAR_WORDS = {
    "en": {
        "word": "the and of is are in to that it with",
        "pause": "but",
        "choice": "or else otherwise",
        "speaker": "i we i'm i've we've",
        "promise": "i'll we'll",
        "report": "said says say wrote writes called calls told tells claimed shouted quoted",
        "negation": "not no never nobody don't doesn't didn't isn't aren't wasn't won't wouldn't",
        "target": "you you're yourself",
        "possessive": "your",
        "kin": "family mother father wife husband kids children son daughter",
        "intent": "will gonna going shall",
        "violence": "kill murder stab shoot strangle hurt",
        "insult": "idiot idiots moron morons imbecile stupid loser scum jerk bastard pathetic worthless",
    },
    "de": {
        "word": "der die das und ist ein eine mit von zu bist",
        "pause": "aber",
        "choice": "oder sonst",
        "speaker": "ich wir",
        "report": "sagte gesagt schrieb nannte",
        "negation": "nicht kein keine nie niemals",
        "target": "du dich dir euch",
        "possessive": "dein deine deinen",
        "kin": "familie mutter vater frau kinder",
        "intent": "werde werden",
        "violence": "töten umbringen erschießen",
        "insult": "dummkopf trottel abschaum",
    },
    "fr": {
        "word": "le les et est un une des du dans qui pour",
        "pause": "mais",
        "choice": "ou sinon",
        "speaker": "je j'ai nous",
        "report": "dit écrit traité",
        "negation": "pas jamais",
        "target": "tu toi te vous",
        "possessive": "ton ta tes votre",
        "kin": "famille mère père femme enfants",
        "intent": "vais allons",
        "violence": "tuer frapper",
        "insult": "crétin imbécile connard",
    },
    "es": {
        "word": "el los las y una del por con para",
        "pause": "pero",
        "choice": "o",
        "speaker": "yo nosotros",
        "report": "dijo escribió llamó",
        "negation": "no nunca jamás",
        "target": "tú te eres usted",
        "possessive": "tu tus",
        "kin": "familia madre padre esposa hijos",
        "intent": "voy vamos",
        "violence": "matar golpear",
        "insult": "idiota imbécil estúpido",
    },
}
TOKEN_KINDS = list(
    dict.fromkeys(
        [*PUNCTUATION, *itertools.chain.from_iterable(GRAMMAR_WORDS.values())]
    )
)

# Total weight at which a short text scores 0.5. A built-in insult needs a target or a second insult to reach it.
EVEN_ODDS_WEIGHT = 3.0
LEXICON_INSULT_WEIGHT = 2.0

# Default weight multiplier for each mark, also used as the prior during training.
PRIOR_FACTORS = {
    "reported": 0.2,
    "negated": 0.05,
    "targeted": 2.5,
    "intended": 2.5,
    "threat": 2.5,
}

# Repeats of a word in the same pattern have diminishing weight, saturating at this multiple of its base weight.
# Otherwise a page that repeats one borderline word would be scored as toxic.
REPEAT_LIMIT = 4
# Borderline words occur by chance in long texts, so the total is discounted beyond roughly this many benign words.
DISCOUNT_WORDS = 300

# Maximum number of plain words between a negation or target and the word it applies to.
MAX_TOKEN_DISTANCE = 3

# A learned term is a word, or a stem of one of these lengths followed by "*".
STEM_LENGTHS = range(4, 8)
FIT_STEPS = 400
L1_PENALTY = 0.7
L2_PENALTY = 0.3
# The precision of the normal prior on the logarithm of each factor.
FACTOR_PENALTY = 4.0

ASSESSMENT_SCHEMA = (
    "score double, clauses array<struct<clause string, pattern string, weight double>>"
)


class ToxicityModel(NamedTuple):
    """Model parameters: weights of learned ``insults``, keyed by word or stem, and the mark ``factors``."""

    insults: Mapping[str, float] = {}
    factors: Mapping[str, float] = PRIOR_FACTORS


class Label(NamedTuple):
    """A symbol passed between transducers, holding the token kind and its accumulated marks."""

    kind: str
    marks: tuple[str, ...] = ()

    def marked(self, mark: str) -> "Label":
        return Label(self.kind, (*self.marks, mark))


# A transducer starts in state 0 and maps a state and an input label to the next state and an output label. The weight
# of such an arc is the product of the factors of the marks that it adds.
Transducer = Callable[[int, Label], tuple[int, Label]]
Arc = tuple[int, Label, float]

CLAUSE_END_KINDS = ("line", "stop", "pause", "quote")
ABUSIVE_KINDS = ("insult", "violence")
PLAIN_KINDS = ("word", "insult", "kin")


def mark_reported_speech(state: int, label: Label) -> tuple[int, Label]:
    """Mark abusive tokens after a third-party reporting verb, until the sentence or the quotation it opens ends.

    First-person forms such as "I told you" or "we have said" do not count as reported speech.
    """
    direct_speech, speaker, after_speaker, reporting, quoting = range(5)
    if state in (reporting, quoting):
        transitions = {
            (reporting, "quote"): quoting,
            (reporting, "stop"): direct_speech,
            (quoting, "quote"): direct_speech,
        }
        state = (
            direct_speech
            if label.kind == "line"
            else transitions.get((state, label.kind), state)
        )
        return state, label.marked("reported") if label.kind in ABUSIVE_KINDS else label
    if label.kind in ("speaker", "promise"):
        return speaker, label
    if label.kind == "report":
        return reporting if state == direct_speech else direct_speech, label
    if label.kind in ("negation", "target", "intent"):
        return state, label
    return (
        after_speaker
        if state == speaker and label.kind in PLAIN_KINDS
        else direct_speech
    ), label


def negation(state: int, label: Label) -> tuple[int, Label]:
    """Mark abusive tokens that closely follow a negation in the same clause.

    The state is the remaining negation scope. It becomes negative after an abusive token or an "or", at which point a
    new subject or a form of address ends the scope: "don't move or I'll ...", "don't be stupid you ...".
    """
    reach, is_consumed = abs(state), state < 0
    if label.kind == "negation":
        return MAX_TOKEN_DISTANCE + 1, label
    if label.kind in CLAUSE_END_KINDS or (
        is_consumed and label.kind in ("speaker", "promise", "intent", "target")
    ):
        return 0, label
    is_consumed |= label.kind in (*ABUSIVE_KINDS, "choice")
    remaining = max(reach - (label.kind in PLAIN_KINDS), 0)
    return -remaining if is_consumed else remaining, (
        label.marked("negated") if reach and label.kind in ABUSIVE_KINDS else label
    )


def target(reach: int, label: Label) -> tuple[int, Label]:
    """Mark an insult that closely follows a second-person reference."""
    if label.kind in ("target", "possessive"):
        return MAX_TOKEN_DISTANCE + 1, label
    remaining = (
        0
        if label.kind in CLAUSE_END_KINDS
        else max(reach - (label.kind in PLAIN_KINDS), 0)
    )
    return remaining, (
        label.marked("targeted") if reach and label.kind == "insult" else label
    )


def threat(state: int, label: Label) -> tuple[int, Label]:
    """Match threats against the addressee or their family, named after the verb or before it ("werde dich töten").

    Negated or reported violence does not match, nor does violence against the addressee's possessions.
    """
    (
        idle,
        intent,
        intent_possessive,
        intent_victim,
        violence,
        violence_possessive,
        intended,
        intended_possessive,
    ) = range(8)
    if label.kind in ("intent", "promise"):
        return intent, label
    if label.kind == "violence" and not label.marks:
        if state == intent_victim:
            return idle, Label("match", ("intended", "threat"))
        return intended if state == intent else violence, label
    if (state, label.kind) in [(intended, "target"), (intended_possessive, "kin")]:
        return idle, Label("match", ("intended", "threat"))
    if (state, label.kind) in [(violence, "target"), (violence_possessive, "kin")]:
        return idle, Label("match", ("threat",))
    transitions = {
        (intent, "word"): intent,
        (intent, "insult"): intent,
        (intent, "target"): intent_victim,
        (intent, "possessive"): intent_possessive,
        (intent_possessive, "kin"): intent_victim,
        (violence, "possessive"): violence_possessive,
        (intended, "possessive"): intended_possessive,
    }
    return transitions.get((state, label.kind), idle), label


def insult(state: int, label: Label) -> tuple[int, Label]:
    """Emit a match for an insult, preserving the marks added by earlier transducers."""
    return state, (
        Label("match", (*label.marks, "insult")) if label.kind == "insult" else label
    )


TRANSDUCER_CASCADE = [mark_reported_speech, negation, target, threat, insult]


def compose_transducers(
    transducers: list[Transducer], factors: Mapping[str, float]
) -> list[dict[str, Arc]]:
    """Compose the transducers in order into one transition table, indexed by reachable state and input kind."""
    states, table = [(0,) * len(transducers)], []
    state_ids = {states[0]: 0}
    while len(table) < len(states):
        arcs = {}
        for kind in TOKEN_KINDS:
            label, next_state = Label(kind), ()
            for transducer, state in zip(transducers, states[len(table)]):
                state, label = transducer(state, label)
                next_state += (state,)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs[kind] = (
                state_ids[next_state],
                label,
                math.prod(factors.get(mark, 1.0) for mark in label.marks),
            )
        table.append(arcs)
    return table


def tokenise(text: bytes) -> list[str]:
    return TOKEN_PATTERN.findall(
        text.decode(errors="replace").lower().replace("’", "'")
    )


def get_lexicon_terms(word: str) -> list[str]:
    """Return the lexicon terms that could match a word: the word itself and its wildcard stems."""
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)),
    ]


def dampen_repeats(count: int) -> float:
    """Return the saturating weight multiplier for ``count`` occurrences of a match: 1, 1.6, 2, and so on."""
    return REPEAT_LIMIT * count / (count + REPEAT_LIMIT - 1)


class Grammar:
    """Scores text using the per-language lexicons, learned insults and composed transducers."""

    def __init__(self, model: ToxicityModel = ToxicityModel()) -> None:
        self.table = compose_transducers(TRANSDUCER_CASCADE, model.factors)
        self.insults = model.insults
        self.openings = {term[: STEM_LENGTHS[0]] for term in model.insults}
        self.own_words = [
            {word: kind for kind, words in word_lists.items() for word in words.split()}
            for word_lists in GRAMMAR_WORDS.values()
        ]
        base_lexicon = {
            word: kind
            for vocab in reversed(self.own_words)
            for word, kind in vocab.items()
            if kind != "word"
        }
        base_lexicon |= {
            char: kind for kind, chars in PUNCTUATION.items() for char in chars
        }
        # A text may mix languages, but entries from the detected language take precedence.
        self.lexicons = [base_lexicon | vocab for vocab in self.own_words]

    def lexicon_of(self, token_counts: Counter) -> dict[str, str]:
        """Return the word-to-kind lexicon for the language that matches the most tokens."""
        votes = [
            sum(token_counts[word] for word in vocab.keys() & token_counts.keys())
            for vocab in self.own_words
        ]
        return self.lexicons[votes.index(max(votes))]

    def weight_of(self, token: str, kind: str) -> float:
        """Return a token's base weight, before mark factors. For an insult, this is the sum over its matching terms."""
        if kind not in ("word", "insult"):
            return 1.0
        return LEXICON_INSULT_WEIGHT * (kind == "insult") + sum(
            self.insults.get(term, 0.0) for term in get_lexicon_terms(token)
        )

    def uses(self, tokens: list[str]) -> Counter:
        """Count matches by (token, kind, marks), treating each plain word as a potential insult."""
        lexicon = self.lexicon_of(Counter(tokens))
        table = self.table
        usages = []
        state = 0
        for token in tokens:
            kind = lexicon.get(token, "word")
            arcs = table[state]
            label = arcs["insult" if kind == "word" else kind][1]
            if label.kind == "match":
                usages.append((token, kind, label.marks))
            state = arcs[kind][0]
        return Counter(usages)

    def assess(self, text: bytes) -> dict:
        """Return the toxicity probability and the matched clauses, each with its highest-weighted pattern."""
        tokens = [*tokenise(text), "\n"]
        token_counts = Counter(tokens)
        prefix_len = STEM_LENGTHS[0]
        lexicon = self.lexicon_of(token_counts)
        candidates = [
            word
            for word in token_counts
            if word[:prefix_len] in self.openings
            and lexicon.get(word, "word") == "word"
        ]
        learned_insults = {
            token: "insult" for token in candidates if self.weight_of(token, "word")
        }
        get_kind = (lexicon | learned_insults if learned_insults else lexicon).get

        clauses, matches, match_counts, state, clause_start, n_benign_tokens = (
            [],
            [],
            Counter(),
            0,
            0,
            len(tokens),
        )
        for position, kind in enumerate(
            map(get_kind, tokens, itertools.repeat("word"))
        ):
            if not state and kind == "word":
                continue
            state, label, factor = self.table[state][kind]
            if label.kind == "match":
                token = tokens[position]
                prev_count, match_counts[token, label] = (
                    match_counts[token, label],
                    match_counts[token, label] + 1,
                )
                weight = self.weight_of(token, lexicon.get(token, "word")) * factor
                matches.append(
                    (
                        weight
                        * (dampen_repeats(prev_count + 1) - dampen_repeats(prev_count)),
                        " ".join(label.marks),
                    )
                )
            elif kind in CLAUSE_END_KINDS:
                if matches:
                    clause_text = " ".join(tokens[clause_start:position])
                    clause_weight = sum(weight for weight, _ in matches)
                    clauses.append(
                        {
                            "clause": clause_text,
                            "pattern": max(matches)[1],
                            "weight": clause_weight,
                        }
                    )
                    n_benign_tokens -= position + 1 - clause_start
                clause_start, matches = position + 1, []
        if not clauses:
            return {"score": 0.0, "clauses": []}
        # Floor the evidence at the highest clause weight so the length discount cannot mask a toxic clause.
        weights = [clause["weight"] for clause in clauses]
        evidence = max(
            *weights, sum(weights) - math.log1p(n_benign_tokens / DISCOUNT_WORDS)
        )
        return {
            "score": 1 / (1 + math.exp(EVEN_ODDS_WEIGHT - evidence)),
            "clauses": clauses,
        }


def fit_weights(matches: pa.Table) -> ToxicityModel:
    """Jointly fit term weights and mark factors by logistic regression of ``toxic`` on the matches per ``doc_id``.

    Each match contributes ``amount`` times its ``term`` weight times the factors in its ``marks`` bitmask. The empty
    term has a fixed weight of 1. L1 regularisation zeroes out terms that appear in a few toxic documents only by
    chance. Factors are regularised towards their priors.
    """
    matches = matches.sort_by(
        [(name, "ascending") for name in ["doc_id", "term", "marks", "amount"]]
    )
    term_ids = matches["term"].combine_chunks().dictionary_encode()
    vocabulary = term_ids.dictionary.to_pylist()
    term_ids = term_ids.indices.to_numpy()
    _, doc_starts, doc_indices = np.unique(
        matches["doc_id"].to_numpy(), return_index=True, return_inverse=True
    )
    mark_masks = matches["marks"].to_numpy()
    amounts = matches["amount"].to_numpy()
    toxic, n_tokens = (
        matches[name].to_numpy()[doc_starts] for name in ["toxic", "n_tokens"]
    )
    offsets = EVEN_ODDS_WEIGHT + np.log1p(n_tokens / DISCOUNT_WORDS)
    has_mark = (
        np.arange(1 << len(PRIOR_FACTORS))[:, None] >> np.arange(len(PRIOR_FACTORS)) & 1
    )
    is_fixed = np.array([term == "" for term in vocabulary], bool)
    prior_means = np.log(list(PRIOR_FACTORS.values()))

    weights, log_factors, squared_grad_sum = is_fixed.astype(float), prior_means, 0.0
    for step in range(FIT_STEPS):
        scaled_amounts = amounts * np.exp(has_mark @ log_factors)[mark_masks]
        log_odds = (
            np.bincount(
                doc_indices, scaled_amounts * weights[term_ids], len(doc_starts)
            )
            - offsets
        )
        match_grads = ((1 + np.tanh(log_odds / 2)) / 2 - toxic)[
            doc_indices
        ] * scaled_amounts
        term_grads = (
            np.bincount(term_ids, match_grads, len(weights))
            + L1_PENALTY
            + L2_PENALTY * weights
        )
        mark_grads = (
            np.bincount(mark_masks, match_grads * weights[term_ids], len(has_mark))
            @ has_mark
        )
        gradient = np.concatenate(
            [term_grads, mark_grads + FACTOR_PENALTY * (log_factors - prior_means)]
        )
        squared_grad_sum = 0.95 * squared_grad_sum + gradient**2
        updates = 0.3 * gradient / np.sqrt(squared_grad_sum + 1)
        weights = np.where(
            is_fixed, 1.0, np.maximum(weights - updates[: len(weights)], 0)
        )
        # Freeze the factors while the term weights warm up, then update them with a decaying learning rate.
        log_factors = log_factors - updates[len(weights) :] * (
            step >= FIT_STEPS // 4
        ) * (1 - step / FIT_STEPS)
    insults = {
        term: weight
        for term, weight in zip(vocabulary, weights.tolist())
        if term and weight > 0
    }
    return ToxicityModel(
        insults, dict(zip(PRIOR_FACTORS, np.exp(log_factors).tolist()))
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return ``doc_id`` and ``toxic`` for labelled documents, sampled in id hash order up to both size limits."""
    doc_sizes = docs.groupBy("doc_id").agg(
        F.sum(coalesce(octet_length("text"), lit(0))).alias("bytes")
    )
    doc_labels = (
        labels.dropna(subset="toxic")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    candidates = (
        doc_labels.join(doc_sizes.filter(col("bytes") <= max_bytes), "doc_id")
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    running_totals = candidates.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy(*sort_keys))
    )
    return running_totals.filter(col("bytes") <= max_bytes).drop("bytes")


def parse_token_usages(serialised: str) -> Iterator[tuple[str, str, int, int]]:
    """Yield (token, kind, marks bitmask, count) for each usage serialised by ``build_training_examples``."""
    for usage in serialised.split():
        token, *fields = usage.split(":")
        yield (
            (token, fields[0], int(fields[1]), int(fields[2]))
            if fields
            else (token, "word", 0, 1)
        )


def build_training_examples(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Extract token ``uses`` from the sample, keeping the lowest ``doc_id`` per near-duplicate group and label."""
    grammar = Grammar()
    mark_bits = {mark: 1 << i for i, mark in enumerate(PRIOR_FACTORS)}

    def serialise_usage(
        token: str, kind: str, marks: tuple[str, ...], count: int
    ) -> str:
        if (kind, marks, count) == ("word", ("insult",), 1):
            return token
        return f"{token}:{kind}:{sum(mark_bits.get(mark, 0) for mark in marks)}:{count}"

    @arrow_udf("family long, n_tokens long, uses string")
    def extract_features(batch: pa.Array) -> pa.Array:
        features_type = pa.struct(
            {"family": pa.int64(), "n_tokens": pa.int64(), "uses": pa.string()}
        )
        chunks = []
        for _, texts in iter_text_slices(batch):
            features = []
            for tokens in map(tokenise, texts.to_pylist()):
                words = [token for token in tokens if token[0].isalpha()]
                shingles = map(
                    " ".join,
                    itertools.zip_longest(words, words[1:], words[2:], fillvalue=""),
                )
                # Bottom-2 MinHash: texts that share most of their shingles likely share the two smallest hashes.
                fingerprint = sum(
                    sorted({zlib.crc32(shingle.encode()) for shingle in shingles})[:2]
                )
                usages = (
                    serialise_usage(*usage, count)
                    for usage, count in grammar.uses(tokens).items()
                    if usage[0][0].isalpha()
                )
                features.append((fingerprint, len(tokens), " ".join(usages)))
            chunks.append(pa.array(features, features_type))
        return pa.concat_arrays(chunks)

    return (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("doc_id", "toxic", extract_features("text").alias("described"))
        .groupBy("described.family", "toxic")
        .agg(
            F.min(struct("doc_id", "described.n_tokens", "described.uses")).alias(
                "first"
            )
        )
        .select("toxic", "first.*")
    )


def select_candidate_terms(examples: DataFrame) -> set[str]:
    """Return terms that occur in at least two toxic examples and more than double the odds of an example being toxic.

    Negated and reported usages are ignored in both classes.
    """
    ignored_mask = sum(
        1 << i for i, factor in enumerate(PRIOR_FACTORS.values()) if factor < 1
    )

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_slices(batch["uses"], 1 << 22):
                doc_freqs = {True: Counter(), False: Counter()}
                for toxic, serialised in zip(
                    batch["toxic"][rows].to_pylist(), chunk.to_pylist()
                ):
                    words = {
                        usage[0]
                        for usage in parse_token_usages(serialised.decode())
                        if not usage[2] & ignored_mask
                    }
                    doc_freqs[toxic].update(
                        set(
                            itertools.chain.from_iterable(map(get_lexicon_terms, words))
                        )
                    )
                for toxic, counts in doc_freqs.items():
                    terms = pa.array(counts, pa.string())
                    doc_counts = pa.array(counts.values(), pa.int64())
                    yield pa.record_batch(
                        {
                            "term": terms,
                            "toxic": pa.repeat(toxic, len(terms)),
                            "docs": doc_counts,
                        }
                    )

    base_rate = examples.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
    counts = examples.mapInArrow(
        count_terms, "term string, toxic boolean, docs long"
    ).groupBy("term")
    counts = counts.agg(
        F.sum(when(col("toxic"), col("docs"))).alias("toxic"),
        F.sum("docs").alias("docs"),
    )
    doubles_odds = col("toxic") / col("docs") > 2 * base_rate / (1 + base_rate)
    return set(
        counts.filter((col("toxic") > 1) & doubles_odds)
        .select("term")
        .toArrow()["term"]
        .to_pylist()
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    max_training_bytes: int = 1 << 28,
) -> ToxicityModel:
    """Learn insult weights and mark factors from ``labels``, which has ``doc_id`` and ``toxic`` columns.

    Labelled documents are sampled by id hash, up to ``max_training_rows`` rows and ``max_training_bytes`` of text. Only
    matches of built-in and candidate terms are collected to the driver, and every candidate term is fitted. Null labels
    and ids are ignored, and a document with conflicting labels is treated as toxic. Exact duplicates and most
    near-duplicates count once, so that rare words on a heavily duplicated page are not learned as insults. No insults
    are learned unless there are both toxic and non-toxic examples.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        sample = sample_labelled_documents(
            docs, labels, max_training_rows, max_training_bytes
        )
        examples = materialize(
            build_training_examples(docs, sample), "toxicity-examples"
        )
        broadcast_terms = spark.sparkContext.broadcast(select_candidate_terms(examples))

        def extract_matches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            candidate_terms = broadcast_terms.value
            prefix_len = STEM_LENGTHS[0]
            prefixes = {term[:prefix_len] for term in candidate_terms}
            for batch in batches:
                matches = Counter()
                for row, serialised in enumerate(batch["uses"].to_pylist()):
                    for token, kind, marks, count in parse_token_usages(serialised):
                        if kind != "word":
                            matches[row, "", marks] += dampen_repeats(count) * (
                                LEXICON_INSULT_WEIGHT if kind == "insult" else 1.0
                            )
                        if (
                            kind in ("word", "insult")
                            and token[:prefix_len] in prefixes
                        ):
                            for term in candidate_terms.intersection(
                                get_lexicon_terms(token)
                            ):
                                matches[row, term, marks] += dampen_repeats(count)
                if matches:
                    rows, terms, marks = map(list, zip(*matches))
                    doc_columns = batch.drop_columns("uses").take(rows).to_pydict()
                    yield pa.record_batch(
                        doc_columns
                        | {
                            "term": terms,
                            "marks": marks,
                            "amount": list(matches.values()),
                        }
                    )

        schema = "toxic boolean, doc_id long, n_tokens long, term string, marks long, amount double"
        return fit_weights(examples.mapInArrow(extract_matches, schema).toArrow())


def with_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.5
) -> DataFrame:
    """Add a document-level ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and ``clauses``.

    ``clauses`` lists every matched clause with its pattern, such as "negated insult", and its weight. Adding an abusive
    clause never lowers the score. Texts with no matches, including null and empty ones, score 0. Rows are scored
    independently, so duplicate rows and null ids are preserved and empty input gives empty output. Existing columns
    with the same names as the output columns are overwritten.
    """
    grammar = Grammar(model)

    @arrow_udf(ASSESSMENT_SCHEMA)
    def score_texts(batch: pa.Array) -> pa.Array:
        clause_type = pa.struct(
            {"clause": pa.string(), "pattern": pa.string(), "weight": pa.float64()}
        )
        assessments = [
            grammar.assess(text)
            for _, texts in iter_text_slices(batch)
            for text in texts.to_pylist()
        ]
        return pa.array(
            assessments,
            pa.struct({"score": pa.float64(), "clauses": pa.list_(clause_type)}),
        )

    # Wrap the UDF in a generator so that a downstream filter on the score cannot make Spark evaluate it twice.
    scored = docs.drop("score", "clauses").select(
        "*", inline_outer(array(score_texts("text")))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the labels of a 20% holdout set."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scored = with_toxicity(docs, fit_toxicity_model(docs, labels.filter(~is_held_out)))
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")
