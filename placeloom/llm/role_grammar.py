"""Find the minimum-cost edits that turn a role sequence into a valid dialogue, using GLR parsing.

With the initials of *system*, *user* and *assistant* as terminals, a dialogue is empty or a ``Chat``::

    Chat     -> Exchange | s Exchange | Chat Exchange
    Exchange -> u a

Each possible edit (keep, delete, rerole or insert a turn) branches the parse. The branches form a
graph-structured stack in which identical stacks and common tails share nodes. In this grammar the
top state alone determines what can follow, so parses with the same top state are merged, keeping
the lowest cost and breaking ties by audit string. At most four parses are active at a time.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, reduce
from typing import NamedTuple

from placeloom.errors import SpecError

KEEP, REROLE, DELETE, INSERT = "KRDI"
# Roles that an edit can assign to a turn, keyed by initial.
SPEAKERS = {"u": "user", "a": "assistant"}
START = "start"

# The grammar's LR(0) automaton. Each state is named after the symbols its rule has matched.
_TRANSITIONS = {
    START: {"s": "s", "u": "u", "Exchange": "Exchange", "Chat": "Chat"},
    "s": {"u": "u", "Exchange": "s Exchange"},
    "u": {"a": "u a"},
    "Chat": {"u": "u", "Exchange": "Chat Exchange"},
}
_REDUCTIONS = {
    "u a": "Exchange",
    "Exchange": "Chat",
    "s Exchange": "Chat",
    "Chat Exchange": "Chat",
}
_ACCEPTING_STATES = (START, "Chat")
# The shortest role sequence that reaches each top state possible after all reductions.
_SHORTEST_ROLE_SEQUENCES = {START: "", "s": "s", "u": "u", "Chat": "ua"}
TOP_STATES = tuple(_SHORTEST_ROLE_SEQUENCES)
_NO_ROLE = "-"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus the penalty for retaining a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise SpecError(
                "no cost may be negative, and an insertion must cost something"
            )


class Token(NamedTuple):
    """The parser's representation of a conversation turn."""

    initial: str
    must_go: bool
    is_truncated: bool


class _Node(NamedTuple):
    state: str
    below: "_Node | None"


class Parse(NamedTuple):
    """A partial parse. For each edit, ``audit`` holds its code and ``roles`` the resulting initial."""

    cost: int
    audit: str
    roles: str
    stack: _Node

    def after(self, edit: str, initial: str, edit_cost: int) -> Iterator["Parse"]:
        """Yield this parse extended by one edit, if the grammar allows it."""
        if stack := (
            self.stack if edit == DELETE else _shift_reduce(self.stack, initial)
        ):
            yield Parse(
                self.cost + edit_cost, self.audit + edit, self.roles + initial, stack
            )


@cache
def _shift_reduce(stack: _Node, symbol: str) -> _Node | None:
    """Shift a symbol and apply all reductions. Caching makes identical stacks share one node."""
    state = _TRANSITIONS[stack.state].get(symbol)
    if state not in _REDUCTIONS:
        return state and _Node(state, stack)
    for _ in state.split()[1:]:
        stack = stack.below
    return _shift_reduce(stack, _REDUCTIONS[state])


def _best_parse_per_state(parses: Iterable[Parse]) -> dict[str, Parse]:
    return {parse.stack.state: parse for parse in sorted(parses, reverse=True)}


def _expand_insertions(
    best_by_state: dict[str, Parse], costs: EditCosts
) -> dict[str, Parse]:
    while True:
        extended = [
            inserted
            for parse in best_by_state.values()
            for initial in SPEAKERS
            for inserted in parse.after(INSERT, initial, costs.insert)
        ]
        if (
            merged := _best_parse_per_state([*best_by_state.values(), *extended])
        ) == best_by_state:
            return best_by_state
        best_by_state = merged


def _branch_parse(parse: Parse, token: Token, costs: EditCosts) -> Iterator[Parse]:
    yield from parse.after(DELETE, _NO_ROLE, costs.delete)
    if not token.must_go:
        penalty = costs.truncated * token.is_truncated
        yield from parse.after(KEEP, token.initial, penalty)
        for initial in SPEAKERS:
            yield from parse.after(REROLE, initial, penalty + costs.rerole)


@lru_cache(maxsize=512)
def parse_tokens(
    tokens: Sequence[Token], costs: EditCosts, entry: str = START, is_end: bool = True
) -> dict[str, Parse]:
    """Parse a tuple of tokens from state ``entry`` and return the best parse per final top state.

    At the end of a conversation (``is_end``), only the best complete dialogue is returned.
    """
    stack = reduce(_shift_reduce, _SHORTEST_ROLE_SEQUENCES[entry], _Node(START, None))
    best_by_state = {entry: Parse(0, "", "", stack)}
    for token in tokens:
        active = _expand_insertions(best_by_state, costs).values()
        best_by_state = _best_parse_per_state(
            branch for parse in active for branch in _branch_parse(parse, token, costs)
        )
    if not is_end:
        return best_by_state
    expanded = _expand_insertions(best_by_state, costs)
    return _best_parse_per_state(
        [min(expanded[state] for state in _ACCEPTING_STATES if state in expanded)]
    )
