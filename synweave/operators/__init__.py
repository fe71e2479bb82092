"""Reusable DataFrame transformations.

All operators use the same column names:

- word graphs are ``(src, dst, weight)``, and graphs used for label voting are ``(u, v, weight)``;
- undirected links are ``(a, b)``;
- labels are ``(node, cls)``, where a null ``cls`` is treated as a regular class;
- contexts are ``(word, sense_no, neighbour, weight)``.
"""
