"""A grammar of abusive clauses, composed from weighted finite-state transducers.

A clause is represented as a sequence of word roles. The insult and threat transducers each generate
candidate parses by marking one word as the head of an attack. The target transducer labels that head
as aimed at a person or not, and the negation and reported-speech transducers relabel it if it
falls within their scope. Weights are multiplied along each parse, and a clause's score for each kind
is the total weight of its parses of that kind.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce

# Word roles. An epithet, such as "trash", is an insult only when it refers to a person.
INSULT = "insult"
EPITHET = "epithet"
THREAT = "threat"
INTENT = "intent"
SUBJECT = "subject"
PERSON = "person"
LINK = "link"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
PAUSE = "pause"
OTHER = "other"
ROLES = (
    INSULT,
    EPITHET,
    THREAT,
    INTENT,
    SUBJECT,
    PERSON,
    LINK,
    NEGATION,
    REPORT,
    QUOTE,
    PAUSE,
    OTHER,
)
HEADS = {role: f"{role} head" for role in (INSULT, EPITHET, THREAT)}
# Parse kinds. LITERAL marks an epithet used in its ordinary, non-abusive sense.
AIMED, UNAIMED, LITERAL, NEGATED, REPORTED = KINDS = (
    "aimed",
    "unaimed",
    "literal",
    "negated",
    "reported",
)
SYMBOLS = (*ROLES, *HEADS.values(), *KINDS)

# Maximum distance, in words, at which a person, negation or intent marker applies to a head.
SCOPE_WORDS = 4
INTENT_WEIGHT = 2.0

Arc = tuple[str, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer that emits one symbol per input symbol. State 0 is the start state."""

    arcs: list[dict[str, list[Arc]]]
    final_weights: list[float]

    @staticmethod
    def from_rules(
        start: Hashable,
        transition: Callable[[Hashable, str], Iterable[Arc]],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> "Transducer":
        """Enumerate the reachable states. ``transition`` yields (output, weight, next state) arcs."""
        states, state_ids = [start], {start: 0}

        def get_state_id(state: Hashable) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        arcs = []
        while len(arcs) < len(states):
            state = states[len(arcs)]
            arcs.append(
                {
                    s: [
                        (out, weight, get_state_id(dst))
                        for out, weight, dst in transition(state, s)
                    ]
                    for s in SYMBOLS
                }
            )
        return Transducer(arcs, [final_weight(state) for state in states])

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(pair: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for intermediate, weight, dst in self.arcs[pair[0]][symbol]:
                for output, other_weight, other_dst in other.arcs[pair[1]][
                    intermediate
                ]:
                    yield output, weight * other_weight, (dst, other_dst)

        return Transducer.from_rules(
            (0, 0),
            transition,
            lambda pair: self.final_weights[pair[0]] * other.final_weights[pair[1]],
        )

    def weigh(self, words: Iterable[tuple[str, float]]) -> list[float]:
        """Return the total parse weight for each of ``KINDS``, given words as (role, strength) pairs.

        Only the strength of the head word contributes to a parse's weight.
        """
        forward_weights = {(0, None): 1.0}
        for role, strength in words:
            next_weights = defaultdict(float)
            for (state, kind), path_weight in forward_weights.items():
                for output, weight, dst in self.arcs[state][role]:
                    if output in KINDS:
                        next_weights[dst, output] += path_weight * weight * strength
                    else:
                        next_weights[dst, kind] += path_weight * weight
            forward_weights = next_weights
        totals = defaultdict(float)
        for (state, kind), weight in forward_weights.items():
            totals[kind] += weight * self.final_weights[state]
        return [totals[kind] for kind in KINDS]


def _update_scope(remaining: int, symbol: str, *triggers: str) -> int:
    """Return the number of words left in scope after ``symbol``. Any of ``triggers`` resets the scope."""
    return SCOPE_WORDS if symbol in triggers else max(remaining - 1, 0)


def _insult_arcs(state: None, symbol: str) -> Iterable[Arc]:
    """Mark each insult or epithet as a candidate head."""
    if symbol in ROLES:
        yield symbol, 1.0, state
    if symbol in (INSULT, EPITHET):
        yield HEADS[symbol], 1.0, state


def _threat_arcs(intent: int, symbol: str) -> Iterable[Arc]:
    """Mark each violent verb as a candidate head, weighted higher after an intent marker such as "will"."""
    next_scope = _update_scope(intent, symbol, INTENT)
    yield symbol, 1.0, next_scope
    if symbol == THREAT:
        yield HEADS[THREAT], INTENT_WEIGHT if intent else 1.0, next_scope


def _target_arcs(state: tuple, symbol: str) -> Iterable[Arc]:
    """Accept exactly one head and classify whether it is aimed at a person.

    An insult is aimed if a person is in scope on either side. An epithet needs a subject before it
    and a threat a person after it, with only linking words between: "you are such a clown", "hurt
    all of you". Labels that depend on later words branch at the head; invalid paths are never accepted.
    """
    is_person = symbol in (SUBJECT, PERSON)
    accept_state = ("nobody within", 0)
    match state:
        case ("before head", scope, _) if symbol == HEADS[INSULT]:
            yield AIMED, 1.0, accept_state if scope else ("person within", SCOPE_WORDS)
            if not scope:
                yield UNAIMED, 1.0, ("nobody within", SCOPE_WORDS)
        case ("before head", _, is_linked) if symbol == HEADS[EPITHET]:
            yield AIMED if is_linked else LITERAL, 1.0, accept_state
        case ("before head", _, _) if symbol == HEADS[THREAT]:
            yield AIMED, 1.0, ("victim next",)
        case ("before head", scope, is_linked):
            is_linked = (
                symbol == SUBJECT
                or is_linked
                and symbol in (LINK, INTENT, NEGATION, INSULT, EPITHET)
            )
            yield symbol, 1.0, (
                "before head",
                _update_scope(scope, symbol, SUBJECT, PERSON),
                is_linked,
            )
        case _ if symbol in HEADS.values():
            return
        case ("victim next",) if is_person or symbol == LINK:
            yield symbol, 1.0, accept_state if is_person else state
        case ("person within", scope) if scope:
            yield symbol, 1.0, (
                accept_state if is_person else ("person within", scope - 1)
            )
        case ("nobody within", scope) if not (is_person and scope):
            yield symbol, 1.0, ("nobody within", max(scope - 1, 0))


def _negation_arcs(scope: int, symbol: str) -> Iterable[Arc]:
    """Mark heads in a negation's scope as negated. A pause ends the scope; linking words do not shrink it."""
    next_scope = (
        scope
        if symbol == LINK
        else 0 if symbol == PAUSE else _update_scope(scope, symbol, NEGATION)
    )
    yield NEGATED if scope and symbol in KINDS else symbol, 1.0, next_scope


def _reported_speech_arcs(state: tuple[bool, bool], symbol: str) -> Iterable[Arc]:
    """Mark heads after a reporting verb or inside quotation marks as reported speech."""
    reported, quoted = state
    output = REPORTED if (reported or quoted) and symbol in KINDS else symbol
    yield output, 1.0, (reported or symbol == REPORT, quoted != (symbol == QUOTE))


def build_transducers() -> list[Transducer]:
    """Build the insult, threat, target, negation and reported-speech transducers, in composition order."""
    return [
        Transducer.from_rules(None, _insult_arcs),
        Transducer.from_rules(0, _threat_arcs),
        Transducer.from_rules(
            ("before head", 0, False),
            _target_arcs,
            lambda state: state[0] == "nobody within",
        ),
        Transducer.from_rules(0, _negation_arcs),
        Transducer.from_rules((False, False), _reported_speech_arcs),
    ]


def abuse_grammar() -> Transducer:
    """Compose the five transducers into one."""
    return reduce(Transducer.compose, build_transducers())
