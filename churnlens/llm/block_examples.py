"""Labelled text blocks from which the block classifier is trained."""

#: What a block is, where it stands (2 article, 1 elsewhere, 0 menus, adverts and the like), then words and link
#: density of the block itself, the one before and the one after, whether it is a paragraph, and the words of the
#: longest block without links in the same section of the page.
BLOCKS = """
text 2  80 0.0   60 0.0   75 0.0   1  80
text 2   1 0.0    0 0.0   90 0.0   0  90
text 2   4 0.0    6 1.0   40 0.0   0  40
text 2   2 0.0  120 0.0    0 0.0   0 120
text 2   9 1.0   70 0.0   50 0.0   0  70
text 2   3 1.0    2 1.0    2 1.0   0   0
text 2  35 0.3   20 0.1   60 0.0   1  60
text 2   7 0.0    5 1.0    0 0.0   1   7
text 2   3 0.0    0 0.0    0 0.0   1   3
text 2   6 0.0    4 0.0    0 0.0   1   6
text 2   5 0.0    5 0.0    3 0.0   1   5
text 2   1 0.0    1 0.0    1 0.0   0   1
text 2   2 0.0    3 1.0    1 1.0   0   2
text 2   4 1.0    1 1.0    2 1.0   0   0
text 2   8 0.9    9 0.0    5 0.0   1   9
text 2   3 0.0    2 0.0    6 1.0   0  30
text 1  90 0.0   70 0.0   80 0.0   1  90
text 1  45 0.1    6 0.0   60 0.0   1  60
text 1  30 0.0    3 1.0   55 0.1   1  55
text 1  25 0.2   40 0.0   12 1.0   1  40
text 1   6 0.0    4 1.0   70 0.0   1  70
text 1   8 0.0   50 0.0   65 0.0   1  65
text 1  12 0.0   30 0.1   45 0.0   1  45
text 1 150 0.2    0 0.0    3 1.0   1 150
text 1  22 0.0    0 0.0    0 0.0   1  22
text 1   5 0.0   40 0.0   45 0.0   1  45
text 1   1 0.0    0 0.0   24 0.0   0  24
text 1   3 0.0    2 1.0   20 0.0   0  20
text 1   2 0.0   22 0.0   28 0.1   0  28
text 1  20 0.0   25 0.0    2 1.0   1  25
text 1   3 0.0    0 0.0    0 0.0   1   3
text 1   4 0.0    0 0.0    2 1.0   1   4
text 1   5 0.0    3 0.0    6 0.0   1   9
text 1   2 0.0    4 0.0    1 0.0   1   7
text 1   1 0.0    3 1.0    2 1.0   1   2
text 1   2 0.0    3 0.0    2 0.0   0  40
text 1   1 0.0    1 0.0    1 0.0   0  25
text 1   4 0.0    2 1.0    3 1.0   0  60
text 1   3 0.0    4 0.0   12 1.0   0  90
text 1   6 0.3    2 0.0    1 0.0   0  35
rest 1   2 1.0    2 1.0    3 1.0   0   0
rest 1   1 1.0    0 0.0    2 1.0   0   0
rest 1   8 0.9   60 0.0    9 1.0   0   0
rest 1  14 0.8   10 0.9   12 0.9   0   0
rest 1   4 0.0    3 1.0    2 1.0   0   4
rest 1   5 0.0    4 0.0    3 0.0   0   5
rest 1   3 0.5   45 0.0    6 0.7   0   0
rest 1   6 0.0    8 0.9    5 0.0   0   6
rest 1  40 0.9   35 0.9   30 0.8   0   0
rest 1   2 0.0    0 0.0    4 1.0   0   2
rest 1   2 1.0    1 1.0   80 0.0   0   0
rest 1   1 1.0    3 1.0   25 0.0   0   0
rest 1   6 0.9    0 0.0   50 0.1   0   0
rest 1  20 1.0   12 1.0  100 0.0   0   0
rest 1   4 0.0   30 0.0    2 1.0   0   4
rest 0  90 0.0   80 0.0   70 0.0   1  90
rest 0  12 0.0    2 1.0   60 0.0   1  60
rest 0   1 1.0    1 1.0    1 1.0   0   0
rest 0  30 0.1   50 0.0    0 0.0   1  50
rest 0   5 0.0  120 0.0    0 0.0   1 120
rest 0  45 0.0    3 0.0   30 0.0   1  45
rest 0   8 0.0   40 0.0   35 0.0   1  40
rest 0 150 0.2    0 0.0   90 0.0   1 150
rest 1   3 0.0    0 0.0    0 0.0   0   3
rest 1   2 0.0    1 0.0    2 0.0   0   4
rest 1   1 0.0    2 1.0    3 1.0   0   1
rest 1   3 1.0    2 1.0    3 1.0   0  70
rest 1   2 1.0   40 0.0    2 1.0   0  40
rest 1   5 1.0    0 0.0    3 1.0   1   0
rest 0   3 0.0    0 0.0    0 0.0   1   3
rest 0   6 0.0    4 0.0    0 0.0   1   6
rest 0   5 0.0    5 0.0    3 0.0   1   5
rest 0   1 0.0    1 0.0    1 0.0   0   1
rest 0   2 0.0    3 1.0    1 1.0   0   2
rest 0   3 0.0    2 0.0    6 0.0   0  30
rest 0   4 0.0   20 0.0   20 0.0   0  80
"""
