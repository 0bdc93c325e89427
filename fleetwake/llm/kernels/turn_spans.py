"""Locates conversation turns in a chat template's output by diffing renderings."""

from collections.abc import Callable, Sequence

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]


def locate_turns(template: Template, turns: Sequence[Turn]) -> dict:
    """Render ``(role, text)`` turns, and find the span of each turn and of its text.

    A turn ends where the rendering up to that turn diverges from the rendering with the next turn
    added. If that is before the end of its own text, the template has rewritten history. In that
    case turn spans are omitted, and only the text spans are located in the full rendering.
    """
    text_spans, stops, rendered = [], [], ""
    for n_turns in range(1, len(turns) + 1):
        previous = rendered
        rendered = template(turns[:n_turns])
        stops.append(_common_prefix_length(previous, rendered))
        if text_spans and stops[-1] < text_spans[-1][1]:
            return _locate_in_full_rendering(template, turns)
        text_spans.append(
            _find_text_span(template, turns[:n_turns], n_turns - 1, rendered)
        )
    stops.append(len(rendered))
    spans = [
        {
            "role": role,
            "start": start,
            "stop": stop,
            "text_start": span[0],
            "text_stop": span[1],
        }
        for (role, _), start, stop, span in zip(turns, stops, stops[1:], text_spans)
    ]
    return {"text": rendered, "turns": spans, "rewrites_history": False}


def locate_part(
    template: Template, turns: Sequence[Turn], first: int, stop: int
) -> dict:
    """Like ``locate_turns`` for ``turns[first:stop]``, with the surrounding turns as context.

    The returned text is the slice of the full rendering that covers those turns. If the template
    rewrites history, no such slice exists and the turns are rendered without context.
    """
    result = locate_turns(template, turns)
    if stop - first == len(turns):
        return result
    if result["rewrites_history"]:
        return _locate_in_full_rendering(template, turns[first:stop])
    part_spans = result["turns"][first:stop]
    start = part_spans[0]["start"]
    spans = [
        {
            name: value if name == "role" else max(0, value - start)
            for name, value in span.items()
        }
        for span in part_spans
    ]
    return result | {
        "text": result["text"][start : part_spans[-1]["stop"]],
        "turns": spans,
    }


def _locate_in_full_rendering(template: Template, turns: Sequence[Turn]) -> dict:
    rendered, spans = template(turns), []
    for index, (role, _) in enumerate(turns):
        start, stop = _find_text_span(template, turns, index, rendered)
        spans.append({"role": role, "text_start": start, "text_stop": stop})
    return {"text": rendered, "turns": spans, "rewrites_history": True}


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, rendered: str
) -> tuple[int, int]:
    """Find a turn's text span by substituting two different probe texts and diffing the output.

    A substring search would fail on escaped text, and on text that resembles template markers.
    """
    role = turns[index][0]
    left, right = (
        template([*turns[:index], (role, probe), *turns[index + 1 :]]) for probe in "ab"
    )
    if left == right:
        return 0, 0
    start = _common_prefix_length(left, right)
    suffix_length = _common_prefix_length(left[start:][::-1], right[start:][::-1])
    return start, max(start, len(rendered) - suffix_length)


def _common_prefix_length(left: str, right: str) -> int:
    if right.startswith(left):
        return len(left)
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        if left[low:middle] == right[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low
