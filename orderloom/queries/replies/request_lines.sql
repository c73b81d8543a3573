-- uses: newest_extraction_replies AS given_replies, reply_bodies AS given_bodies, body_lines
SELECT document_id, line_number, description_raw, product_code, description, quantity, unit, unit_price, amount
FROM body_lines
