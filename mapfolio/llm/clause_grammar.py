"""A grammar for detecting abusive clauses, composed of five small weighted transducers.

The input is a clause as a sequence of word classes. The first three transducers mark words with
their context, and the last two match insults and threats and weight them by those marks. Arcs carry
weight names rather than values, so that the values can be learned from labels.
"""

from collections.abc import Callable, Hashable, Iterable
from enum import IntEnum
from functools import reduce
from typing import NamedTuple

# Number of following words in the scope of a negator or an expression of intent.
SCOPE_LENGTH = 4


class TokenKind(IntEnum):
    OTHER = 0
    INSULT = 1
    VIOLENCE = 2
    INTENT = 3
    TARGET = 4
    NEGATOR = 5
    REPORT = 6
    BREAK = 7
    OWN_INTENT = 8
    END = 9


# Common English insults, and words that insult when aimed at someone but also have neutral uses.
INSULTS = (
    "arsehole asshole bastard bitch cretin dickhead dimwit dipshit douchebag dumbass halfwit idiot "
    "idiots imbecile jackass lowlife moron morons nitwit numbskull scumbag slut twat wanker whore"
)
MILD_INSULTS = (
    "brainless clown coward creep despicable disgusting dumb filth fool freak garbage hideous "
    "ignorant incompetent jerk liar loser losers parasite pathetic pig rat repulsive scum stupid "
    "swine trash ugly useless vermin vile worthless"
)
# English words for each class. Training adds insults in any language.
LEXICON = {
    TokenKind.INSULT: f"{INSULTS} {MILD_INSULTS}",
    TokenKind.VIOLENCE: "hurt kill murder punch shoot stab strangle torture",
    TokenKind.INTENT: "going gonna shall wanna want will",
    TokenKind.OWN_INTENT: "i'll we'll",
    TokenKind.BREAK: ", : although and because but he i i'm if she so then they unless we we're while",
    TokenKind.TARGET: "you you're your yours yourself yourselves",
    TokenKind.NEGATOR: "ain't aren't don't isn't never no nobody not wasn't weren't won't wouldn't",
    TokenKind.REPORT: "accused alleged called claimed claims quoted reported said says shouted wrote",
}

# Arc weights before any training.
PRIOR_WEIGHTS = {
    "insult": 0.0,
    "threat": -1.5,
    "targeted": 2.5,
    "negated": -6.0,
    "reported": -5.0,
}
# These scale down a clause's probability however strong its words are. The others add log-odds.
MITIGATING_FEATURES = ("negated", "reported")


class Symbol(NamedTuple):
    kind: TokenKind
    marks: frozenset[str] = frozenset()

    def marked(self, mark: str, condition: object) -> "Symbol":
        return self._replace(marks=self.marks | {mark}) if condition else self


# A transducer maps a state (initially None) and a symbol to the next state, output and weights.
Arc = tuple[Hashable, Symbol, tuple[str, ...]]
Transducer = Callable[[Hashable, Symbol], Arc]


def negation(reach: int | None, symbol: Symbol) -> Arc:
    """Mark words in a negator's scope, which ends early at a comma, conjunction or new subject."""
    if symbol.kind in (TokenKind.BREAK, TokenKind.OWN_INTENT):
        return None, symbol, ()
    return (
        _update_scope(symbol, reach, TokenKind.NEGATOR),
        symbol.marked("negated", reach),
        (),
    )


def reported_speech(reporting: bool | None, symbol: Symbol) -> Arc:
    """Mark the rest of a clause after a reporting verb, as in "he *called* her an idiot"."""
    next_state = reporting or symbol.kind == TokenKind.REPORT or None
    return next_state, symbol.marked("reported", reporting), ()


def target(addressed: bool | None, symbol: Symbol) -> Arc:
    """Emit the ``targeted`` weight if the clause addresses someone, before or after the abuse."""
    weights = ("targeted",) if addressed and symbol.kind == TokenKind.END else ()
    return addressed or symbol.kind == TokenKind.TARGET or None, symbol, weights


def insult(reading: frozenset | None, symbol: Symbol) -> Arc:
    """Match an insult. A mitigated match is deferred so a less mitigated threat can override it."""
    if symbol.kind == TokenKind.INSULT:
        reading = _select_fewer_marks(reading, symbol.marks | {"insult"})
    if symbol.kind != TokenKind.END:
        return reading, symbol, ()
    return (
        None,
        Symbol(TokenKind.END, reading or frozenset()),
        ("insult",) * (reading == {"insult"}),
    )


def threat(state: tuple | None, symbol: Symbol) -> Arc:
    """Match a violent word within the scope of an intent word, as in "I *will* *hurt* you"."""
    reach, reading = state or (None, None)
    if symbol.kind == TokenKind.VIOLENCE and reach:
        reading = _select_fewer_marks(reading, symbol.marks | {"threat"})
    if symbol.kind != TokenKind.END:
        return (
            (
                _update_scope(symbol, reach, TokenKind.INTENT, TokenKind.OWN_INTENT),
                reading,
            ),
            symbol,
            (),
        )
    # Score each clause once, by its least mitigated match. An unmitigated insult is already scored.
    least_mitigated = min(
        filter(None, (symbol.marks, reading)), key=len, default=frozenset()
    )
    return (
        None,
        symbol,
        () if least_mitigated == {"insult"} else tuple(sorted(least_mitigated)),
    )


def _update_scope(
    symbol: Symbol, reach: int | None, *triggers: TokenKind
) -> int | None:
    return SCOPE_LENGTH if symbol.kind in triggers else (reach and reach - 1) or None


def _select_fewer_marks(reading: frozenset | None, marks: frozenset) -> frozenset:
    return marks if reading is None or len(marks) < len(reading) else reading


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds ``first`` into ``second`` and concatenates their weights."""

    def composed(state: tuple | None, symbol: Symbol) -> Arc:
        first_state, second_state = state or (None, None)
        first_state, intermediate, first_weights = first(first_state, symbol)
        second_state, output, second_weights = second(second_state, intermediate)
        return (first_state, second_state), output, first_weights + second_weights

    return composed


class ClauseGrammar:
    """The composed transducer, compiled to a transition table over its reachable states."""

    def __init__(self):
        transducer = reduce(
            compose, [negation, reported_speech, target, insult, threat]
        )
        states, state_ids = [None], {None: 0}
        self._arcs: list[list[tuple[int, tuple[str, ...]]]] = []
        for state in states:
            arcs = [transducer(state, Symbol(kind)) for kind in TokenKind]
            for next_state, _, _ in arcs:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            self._arcs.append(
                [(state_ids[next_state], weights) for next_state, _, weights in arcs]
            )

    def match(self, clause: Iterable[int]) -> tuple[str, ...]:
        """Return the weight names along a clause's path; empty if it has no insult or threat."""
        state, path_weights = 0, ()
        for kind in (*clause, TokenKind.END):
            state, weights = self._arcs[state][kind]
            path_weights += weights
        return (
            path_weights if "insult" in path_weights or "threat" in path_weights else ()
        )
