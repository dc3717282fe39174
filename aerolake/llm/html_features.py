"""Extract ancestor, text and position features for each leaf block of a page."""

from collections import Counter
from itertools import accumulate

from aerolake.llm.html_blocks import Block, Element, Page

# Maps each page role to the tags and class, id or role tokens that indicate it.
ROLE_WORDS = {
    "article": "article entry post story",
    "content": "content main prose text",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "header": "banner branding header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads advert advertisement advertising adverts promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "sharing": "share sharing social",
    "comments": "comment comments discussion replies reply respond responses",
}
MAIN_ROLES = frozenset({"article", "content"})

_WORD_TO_ROLE = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
_SENTENCE_ENDS = tuple('.!?…。"”')
_HEADLINE_BONUS = 4


def infer_element_roles(page: Page) -> dict[Element, frozenset[str]]:
    """Infer each element's roles, including those inherited from its ancestors.

    An element that wraps a headline and most of the text gets no boilerplate role from its own tag
    or attributes. A header inside an article is treated as part of the article.
    """
    text_offsets = list(
        accumulate((len(block.text) for block in page.blocks), initial=0)
    )
    headline_counts = list(
        accumulate((block.element.tag == "h1" for block in page.blocks), initial=0)
    )
    roles: dict[Element, frozenset[str]] = {}
    for element in page.elements:
        own_roles = {
            _WORD_TO_ROLE[word]
            for word in (element.tag, *element.names)
            if word in _WORD_TO_ROLE
        }
        inherited_roles = roles.get(element.parent, frozenset())
        if own_roles:
            has_most_text = (
                2 * (text_offsets[element.end] - text_offsets[element.start])
                > text_offsets[-1]
            )
            if (
                has_most_text
                and headline_counts[element.end] > headline_counts[element.start]
            ):
                own_roles &= MAIN_ROLES
            if "article" in own_roles | inherited_roles:
                own_roles.discard("header")
        roles[element] = (
            inherited_roles if element.tag == "body" else inherited_roles | own_roles
        )
    return roles


def extract_block_features(page: Page) -> list[list[str]]:
    """Return the feature names for each leaf block. All features are language-independent."""
    roles = infer_element_roles(page)
    ancestors: dict[Element, frozenset[str]] = {}
    for element in page.elements:
        ancestors[element] = ancestors.get(element.parent, frozenset()) | {
            f"in {element.tag}"
        }
    content_blocks = [
        block for block in page.blocks if roles[block.element] <= MAIN_ROLES
    ]
    has_article = any("article" in roles[block.element] for block in content_blocks)
    container = _find_densest_container(content_blocks) or page.elements[0]

    def build_features(index: int, block: Block) -> list[str]:
        element = block.element
        block_roles = roles[block.element]
        position = (
            "before"
            if index < container.start
            else "inside" if index < container.end else "after"
        )
        distance = min(max(container.start - index, index + 1 - container.end, 0), 3)
        link_density_bin = round(3 * block.link_share)
        word_count_bin = min(block.text.count(" ").bit_length(), 7)
        category = (
            "aside" if block_roles - MAIN_ROLES else min(block_roles, default="plain")
        )
        return [
            *ancestors[element],
            *(f"role {role}" for role in block_roles),
            f"marked {category}",
            f"marked {category} {position} core, article {has_article}",
            f"tag {element.tag}",
            f"tag {element.tag} {category} {distance} {position} core",
            f"child of core {element.parent is container}",
            f"links {link_density_bin}",
            f"links {link_density_bin} tag {element.tag}",
            f"words {word_count_bin}",
            f"sentence {block.text.endswith(_SENTENCE_ENDS)}",
            f"rights {'©' in block.text}",
        ]

    return [build_features(index, block) for index, block in enumerate(page.blocks)]


def _find_densest_container(blocks: list[Block]) -> Element | None:
    """Find the element whose children have the most non-link text, boosting any after a headline."""
    scores: Counter[Element] = Counter()
    boosted_containers, after_headline = set(), False
    for block in blocks:
        container = block.element.parent or block.element
        scores[container] += len(block.text) * (1 - block.link_share)
        if after_headline:
            boosted_containers.add(container)
        after_headline = block.element.tag == "h1"
    for container in boosted_containers:
        scores[container] *= _HEADLINE_BONUS
    return max(scores, key=scores.get, default=None)
