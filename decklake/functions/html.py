"""A minimal HTML tree for the page extractors, built on the standard library.

Pages are parsed one at a time inside Arrow batches on the executors. The
tree keeps tag, attributes (entities decoded), children and parent, which is
all the extractors need: first/all descendants by tag, class or predicate,
text content, and parent links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser

# Elements that never have content, so an unclosed <br> does not swallow the page.
VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                       "meta", "param", "source", "track", "wbr"})


class Node:
    """An element (or the document root, with tag ``None``)."""

    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str | None, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent

    def has_class(self, name: str) -> bool:
        return name in (self.attrs.get("class") or "").split()

    def iter(self) -> Iterator[Node]:
        """Descendant elements in document order."""
        stack = [c for c in reversed(self.children) if isinstance(c, Node)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))

    def find_all(self, tag: str | None = None, cls: str | None = None,
                 pred: Callable[[Node], bool] | None = None) -> list[Node]:
        return [n for n in self.iter()
                if (tag is None or n.tag == tag) and (cls is None or n.has_class(cls))
                and (pred is None or pred(n))]

    def find(self, tag: str | None = None, cls: str | None = None,
             pred: Callable[[Node], bool] | None = None) -> Node | None:
        for n in self.iter():
            if (tag is None or n.tag == tag) and (cls is None or n.has_class(cls)) \
                    and (pred is None or pred(n)):
                return n
        return None

    def strings(self) -> list[str]:
        """Text pieces under this element, in document order."""
        out: list[str] = []
        stack: list[Node | str] = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                out.append(item)
            else:
                stack.extend(reversed(item.children))
        return out

    @property
    def text(self) -> str:
        return "".join(self.strings())

    def attr(self, name: str, default: str | None = None) -> str | None:
        return self.attrs.get(name, default)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node(None, {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str | None) -> Node:
    """Parse page text into a tree; ``None`` gives an empty document."""
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root
