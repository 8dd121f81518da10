"""From a PNG picture to the numbers that an image network reads."""

from __future__ import annotations

import struct
import zlib

import numpy as np

from vectag.operators.embed import PNG_SIGNATURE, OnnxEncoder

# The network sees the middle of a picture whose shorter side has SHORT_SIDE pixels.
SHORT_SIDE, CROP = 256, 224
# Mean and standard deviation of red, green and blue over the ImageNet pictures.
COLOUR_MEAN = np.array([0.485, 0.456, 0.406])
COLOUR_DEVIATION = np.array([0.229, 0.224, 0.225])
# Values per pixel by PNG colour type: grey, colour, palette, grey and colour with transparency.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def _unfiltered(lines: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Pixels from lines that store differences to a guess made of earlier pixels.

    The guess needs the pixels to the left, above and between, so a whole anti-diagonal is done at once.
    """
    if not filters.any():
        return lines
    height, width, channels = lines.shape
    out = np.zeros((height + 1, width + 1, channels), np.int16)
    for diagonal in range(height + width - 1):
        rows = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        columns = diagonal - rows
        left, up, corner = out[rows + 1, columns], out[rows, columns + 1], out[rows, columns]
        to_left, to_up, to_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
        closest = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
        guess = np.choose(filters[rows, None], [np.zeros_like(left), left, up, (left + up) // 2, closest])
        out[rows + 1, columns + 1] = (lines[rows, columns] + guess) % 256
    return out[1:, 1:].astype(np.uint8)


def decode_png(content: bytes) -> np.ndarray:
    """A PNG picture as rows, columns and red, green, blue from 0 to 255. Transparency is left out.

    Raises ``ValueError`` for anything but a whole PNG file with 8 bits a value and no interlacing.
    """
    if not content.startswith(PNG_SIGNATURE):
        raise ValueError("not a PNG picture")
    place, header, palette, data = len(PNG_SIGNATURE), b"", b"", []
    while True:
        if place + 12 > len(content):
            raise ValueError("truncated")
        size, kind = struct.unpack_from(">I4s", content, place)
        part = content[place + 8:place + 8 + size]
        place += size + 12
        if kind == b"IEND":
            break
        if kind == b"IHDR":
            header = part
        elif kind == b"PLTE":
            palette = part
        elif kind == b"IDAT":
            data.append(part)
    if len(header) != 13:
        raise ValueError("no header")
    width, height, bits, colour, _, _, interlaced = struct.unpack(">IIBBBBB", header)
    if bits != 8 or interlaced or colour not in CHANNELS:
        raise ValueError("unsupported kind of PNG")
    try:
        lines = np.frombuffer(zlib.decompress(b"".join(data)), np.uint8).reshape(height, 1 + width * CHANNELS[colour])
    except zlib.error as damage:
        raise ValueError("damaged") from damage
    pixels = _unfiltered(lines[:, 1:].reshape(height, width, CHANNELS[colour]), lines[:, 0])
    if colour == 3:
        return np.frombuffer(palette, np.uint8).reshape(-1, 3)[pixels[..., 0]]
    return np.repeat(pixels[..., :1], 3, axis=2) if colour in (0, 4) else pixels[..., :3]


def _middle(image: np.ndarray, axis: int, step: float) -> np.ndarray:
    """The middle CROP places along an axis, ``step`` pixels apart, each mixed from its two neighbours."""
    size = image.shape[axis]
    first = (round(size / step) - CROP) // 2
    at = np.clip((np.arange(CROP) + first + 0.5) * step - 0.5, 0, size - 1)
    low = at.astype(int)
    share = (at - low).reshape((-1, 1, 1) if axis == 0 else (1, -1, 1))
    return image.take(low, axis) * (1 - share) + image.take(np.minimum(low + 1, size - 1), axis) * share


def network_input(content: bytes) -> np.ndarray:
    """A PNG picture as an image network reads it: colour, row, column, centred and scaled."""
    image = decode_png(content)
    step = min(image.shape[:2]) / SHORT_SIDE
    image = _middle(_middle(image, 0, step), 1, step) / 255
    return ((image - COLOUR_MEAN) / COLOUR_DEVIATION).transpose(2, 0, 1).astype(np.float32)


def network_encoder(network) -> OnnxEncoder:
    """An encoder of PNG pictures for :func:`vectag.operators.embed.embed_media`, from a broadcast ONNX file.

    Pictures go through the network one by one: equal files then get equal vectors to the last bit.
    """
    return OnnxEncoder(network.value, network_input, batch_size=1)
