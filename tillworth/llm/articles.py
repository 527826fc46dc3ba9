"""Main-content extraction based on text mass, the number of characters outside links.

Markup is used only to weight the mass. First, the page and its hinted parts are scored. A part with the top score is
assumed to contain the article, so its hint is overridden; the others are dropped. Next, the main element is compared
with the remaining text, and finally article elements with the text around them. This prevents a teaser from being
selected instead of the main article.
"""

from collections import Counter
from collections.abc import Iterable, Sequence

from tillworth.llm.html_hints import Hint
from tillworth.llm.html_outline import Block, Part

# Mass multipliers for text inside a main or article element, and for text alongside the page's first headline.
_IN_STORY, _BY_HEADLINE = 3, 4
# Mass multiplier for each part hint. Boilerplate (FURNITURE) gets zero weight unless it contains a headline.
_HINT_WEIGHTS = {
    Hint.TOPICAL: 0.5,
    Hint.DOUBTFUL: 0.5,
    Hint.WRAPPER: 0.5,
    Hint.FURNITURE: 0.02,
    Hint.BARRED: 0,
}
# Minimum mass for a part to count as a section of the surrounding text, provided it is not link-heavy.
_SECTION_MASS_THRESHOLDS = {Hint.TOPICAL: 1, Hint.DOUBTFUL: 100}
# Assumed mass of a form control's caption.
_CAPTION_MASS = 25


def extract_article_blocks(
    blocks: Sequence[Block], parts: Sequence[Part]
) -> list[Block]:
    """Return the main article's blocks in page order. Link-heavy blocks are kept only inside an article element."""
    content_part_ids = _select_content_parts(blocks, parts)
    blocks = [block for block in blocks if block.part in content_part_ids]
    main_blocks = [block for block in blocks if block.in_main]
    if main_blocks and _IN_STORY * _BY_HEADLINE * _mass(main_blocks) >= _mass(blocks):
        blocks = main_blocks
    return [
        block
        for block in _select_main_article(blocks)
        if block.article or not _is_link_heavy(block.mass, len(block.text))
    ]


def _select_content_parts(blocks: Sequence[Block], parts: Sequence[Part]) -> set[int]:
    """Return the IDs of the page root, the top-scoring part, its ancestors, and all of their sections."""
    masses, lengths = Counter(), Counter()
    for block in blocks:
        masses[block.part] += block.mass
        lengths[block.part] += len(block.text)
    # A section is scored with its parent's container. Any other part is its own container.
    headline_parts = {block.part for block in blocks if block.is_headline}
    weights = [1.0]
    containers = [0]
    for part_id, part in enumerate(parts[1:], 1):
        is_long = (
            part.hint in _SECTION_MASS_THRESHOLDS
            and masses[part_id] >= _SECTION_MASS_THRESHOLDS[part.hint]
        )
        is_section = is_long and not _is_link_heavy(masses[part_id], lengths[part_id])
        hint_weight = (
            0
            if part.hint is Hint.FURNITURE and part_id not in headline_parts
            else _HINT_WEIGHTS[part.hint]
        )
        weights.append(weights[part.parent] * (1 if is_section else hint_weight))
        containers.append(containers[part.parent] if is_section else part_id)

    scores = Counter({0: 0})
    for block in blocks:
        scores[containers[block.part]] += block.mass * (
            _IN_STORY if block.in_main or block.article else 1
        )
    if headline := next(
        (block for block in blocks if block.is_headline and weights[block.part]), None
    ):
        scores[containers[headline.part]] *= _BY_HEADLINE
    scores.subtract(
        {
            container: _CAPTION_MASS * parts[container].n_controls
            for container in scores
            if container
        }
    )
    selected = {0}
    current = max(scores, key=lambda container: weights[container] * scores[container])
    while current:
        selected.add(current)
        current = containers[parts[current].parent]
    return {
        part_id for part_id, container in enumerate(containers) if container in selected
    }


def _select_main_article(blocks: Sequence[Block]) -> list[Block]:
    """Select the top-scoring article element and any with a similar score, or non-article text if it scores higher."""
    masses = Counter()
    for block in blocks:
        masses[block.article] += block.mass
    scores = {
        article: mass * (_IN_STORY if article else 1)
        for article, mass in masses.items()
    }
    if headline_article := next(
        (block.article for block in blocks if block.is_headline), None
    ):
        scores[headline_article] *= _BY_HEADLINE
    best_article = max(
        scores, key=lambda article: (scores[article], article), default=0
    )
    if not best_article:
        return [block for block in blocks if not block.article]

    def is_article_content(block: Block) -> bool:
        if block.article:
            return 2 * scores[block.article] >= scores[best_article]
        # The main element may contain the article's headline or a long introduction.
        return block.in_main and (
            block.is_headline
            and not headline_article
            or 2 * masses[0] >= masses[best_article]
        )

    return list(filter(is_article_content, blocks))


def _mass(blocks: Iterable[Block]) -> int:
    return sum(block.mass for block in blocks)


def _is_link_heavy(mass: int, length: int) -> bool:
    return 3 * mass < length
