"""Reference conversation repair: try every edit at every row, breaking ties by full edit script."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import pairwise

# Keyed by the last repaired role's initial: the roles allowed next, and those required to finish.
_ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}
_CLOSING_ROLES = {"": [], "s": ["user", "assistant"], "u": ["assistant"], "a": []}


def find_turn_errors(rows: list[tuple]) -> list[str | None]:
    seen, errors = set(), []
    for _, role, text in rows:
        non_whitespace = re.findall("[^\x20\x09-\x0d]", text)
        if not non_whitespace:
            errors.append("blank")
        elif (role, text) in seen:
            errors.append("duplicate")
        else:
            errors.append(None if non_whitespace[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return errors


def find_min_cost_edits(rows: list[tuple]) -> tuple[int, str, list[tuple[str, str]]]:
    """Return the minimum cost, its edit script and the repaired rows."""
    best = {
        state: (5 * len(roles), "I" * len(roles), [(role, "") for role in roles])
        for state, roles in _CLOSING_ROLES.items()
    }

    def prepend_edit(cost: int, op: str, output_rows: list, suffix: tuple) -> tuple:
        return cost + suffix[0], op + suffix[1], output_rows + suffix[2]

    for (_, role, text), error in reversed(list(zip(rows, find_turn_errors(rows)))):
        suffix_best, best = best, {
            state: prepend_edit(2, "D", [], best[state]) for state in best
        }
        edits = [(0, "K", role), (1, "R", "user"), (1, "R", "assistant")]
        for state in best:
            for cost, op, new_role in edits * (error in (None, "truncated")):
                if new_role[:1] in list(_ALLOWED_NEXT_ROLES[state]):
                    candidate = prepend_edit(
                        cost + 5 * bool(error),
                        op,
                        [(new_role, text)],
                        suffix_best[new_role[0]],
                    )
                    best[state] = min(best[state], candidate)
        for state in list(best) * 3:
            new_role = "assistant" if state == "u" else "user"
            best[state] = min(
                best[state], prepend_edit(5, "I", [(new_role, "")], best[new_role[0]])
            )
    return best[""]


def build_reference_report(turns: list[tuple], conv_ids: set) -> dict:
    """Map each conv_id to its gaps, three error counts, illegal transitions, cost, audit, hash."""
    conversations, report = defaultdict(list), {}
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id in conv_ids:
        rows = sorted(
            conversations[conv_id], key=lambda r: (r[0] is not None, r[0] or 0, *r[1:])
        )
        turn_numbers = {turn for turn, *_ in rows} - {None}
        error_counts, (cost, audit, repaired) = Counter(
            find_turn_errors(rows)
        ), find_min_cost_edits(rows)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))
        report[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *(
                error_counts[error_type]
                for error_type in ("blank", "duplicate", "truncated")
            ),
            sum(
                a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
            ),
            cost,
            audit,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        )
    return report
