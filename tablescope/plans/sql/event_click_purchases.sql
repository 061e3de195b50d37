WITH numbered AS (SELECT row_number() OVER () AS n, * FROM events WHERE event_type = 'purchase'),
led AS (
  SELECT p.n, max({'at': c.ts, 'id': c.event_id}) AS click
  FROM numbered p JOIN events c ON c.event_type = 'click' AND c.user_id = p.user_id AND c.ts BETWEEN p.ts - INTERVAL 24 HOUR AND p.ts
  GROUP BY p.n)
SELECT event_id, user_id, ts, value, click.id AS click_id, click.at AS clicked_at FROM numbered LEFT JOIN led USING (n)
