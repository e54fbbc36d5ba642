"""A grammar for detecting abusive clauses, composed from five weighted finite-state transducers.

A sentence is a sequence of word classes, with `END` after each clause. Weights are multiplied within
a clause. The insult and threat transducers replace the clause's `END` with the abuse category.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

WORD = "word"
INSULT = "slur"
HARM = "harm"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
END, TARGETED_END = "end", "targeted end"
ABUSE_KINDS = ("insult", "targeted insult", "threat")
SYMBOLS = (
    WORD,
    INSULT,
    HARM,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    END,
    TARGETED_END,
    *ABUSE_KINDS,
)

REPORTED_WEIGHT = 0.1
NEGATED_WEIGHT = 0.05
FURTHER_INSULT_WEIGHT = 2.0
TARGETED_WEIGHT = 4.0
THREAT_WEIGHT = 8.0
NEGATION_WINDOW = 4

Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer, where `arcs[state, symbol]` is `(next_state, output, weight)`."""

    start: Hashable
    arcs: dict[tuple[Hashable, str], Arc]

    @classmethod
    def from_rule(
        cls, start: Hashable, transition: Callable[[Hashable, str], Arc]
    ) -> "Transducer":
        """Build a transducer by evaluating `transition` on every state reachable from `start`."""
        arcs, pending = {}, [start]
        while pending:
            state = pending.pop()
            if (state, WORD) not in arcs:
                arcs |= {
                    (state, symbol): transition(state, symbol) for symbol in SYMBOLS
                }
                pending += [arcs[state, symbol][0] for symbol in SYMBOLS]
        return cls(start, arcs)

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into `other`."""

        def composed_transition(states: tuple[Hashable, Hashable], symbol: str) -> Arc:
            next_state, intermediate, weight = self.arcs[states[0], symbol]
            other_next_state, output, other_weight = other.arcs[states[1], intermediate]
            return (next_state, other_next_state), output, weight * other_weight

        return Transducer.from_rule((self.start, other.start), composed_transition)

    def run(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        """Yield the output symbol and weight for each input symbol."""
        state = self.start
        for symbol in symbols:
            state, output, weight = self.arcs[state, symbol]
            yield output, weight


def build_abuse_grammar() -> Transducer:
    """Compose the reported speech, negation, target, threat and insult transducers, in that order."""
    transitions = (
        (_reported_speech_transition, WORD),
        (_negation_transition, 0),
        (_target_transition, False),
        (_threat_transition, WORD),
        (_insult_transition, False),
    )
    return reduce(
        Transducer.then,
        (Transducer.from_rule(start, transition) for transition, start in transitions),
    )


def _reported_speech_transition(opener: str, symbol: str) -> Arc:
    """Down-weight abuse inside quotation marks or after a reporting verb in the same clause."""
    if symbol == QUOTE:
        opener = WORD if opener == QUOTE else QUOTE
    elif opener != QUOTE and symbol in (REPORT, END):
        opener = REPORT if symbol == REPORT else WORD
    return (
        opener,
        symbol,
        REPORTED_WEIGHT if opener != WORD and symbol in (INSULT, HARM) else 1.0,
    )


def _negation_transition(reach: int, symbol: str) -> Arc:
    """Down-weight abuse shortly after a negation in the same clause. A second negation cancels the first."""
    if symbol == NEGATION:
        return 0 if reach else NEGATION_WINDOW, symbol, 1.0
    weight = NEGATED_WEIGHT if reach and symbol in (INSULT, HARM) else 1.0
    return 0 if symbol == END else max(reach - 1, 0), symbol, weight


def _target_transition(named: bool, symbol: str) -> Arc:
    """Replace `END` with `TARGETED_END` if the clause refers to a person."""
    if symbol == END:
        return False, TARGETED_END if named else END, 1.0
    return named or symbol == TARGET, symbol, 1.0


def _threat_transition(reached: str, symbol: str) -> Arc:
    """Detect a threat: `INTENT` followed by `HARM` in a clause with a target."""
    if symbol in (END, TARGETED_END):
        return (
            (WORD, "threat", THREAT_WEIGHT)
            if (reached, symbol) == (HARM, TARGETED_END)
            else (WORD, symbol, 1.0)
        )
    return (
        symbol if (reached, symbol) in ((WORD, INTENT), (INTENT, HARM)) else reached,
        symbol,
        1.0,
    )


def _insult_transition(seen: bool, symbol: str) -> Arc:
    """Detect an insult, increasing the weight for each additional insult and for a targeted clause."""
    if symbol == INSULT:
        return True, symbol, FURTHER_INSULT_WEIGHT if seen else 1.0
    if seen and symbol in (END, TARGETED_END):
        return (
            (False, "insult", 1.0)
            if symbol == END
            else (False, "targeted insult", TARGETED_WEIGHT)
        )
    return seen and symbol not in ABUSE_KINDS, symbol, 1.0
